SELECT loaded_at::DATE AS load_date, count(*) AS received, count(*) - count(reason) AS kept,
       count(*) FILTER (reason = 'missing_key') AS missing_key,
       count(*) FILTER (reason = 'bad_count') AS bad_count,
       count(*) FILTER (reason = 'bad_amount') AS bad_amount,
       count(*) FILTER (reason = 'bad_time') AS bad_time,
       count(*) FILTER (reason = 'future_time') AS future_time,
       count(*) FILTER (reason IS NULL AND total_amount NOT BETWEEN
           sku_count::DECIMAL(30, 4) * 0.01 AND sku_count::DECIMAL(30, 4) * 10000)
           AS price_warnings,
       count(reason) / count(*) AS reject_share
FROM screened_lines
GROUP BY load_date
