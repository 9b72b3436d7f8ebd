-- The order checks, before and after cleaning.
WITH lines AS (
    SELECT unnest(if(reason IS NULL, ['raw', 'clean'], ['raw'])) AS stage, *,
           (total_amount::DECIMAL(38, 4) * 10000)::HUGEINT * if(sku_count < 0, -1, 1) AS amount,
           abs(sku_count::DECIMAL(38, 4) * 10000)::HUGEINT AS units
    FROM screened_lines
), counts AS (
    SELECT stages.stage, count(lines.stage) AS total_records,
           total_records - count(order_id) AS order_id_completeness,
           total_records - count(mobile_number) AS mobile_number_completeness,
           total_records - count(order_date_time) AS order_date_time_completeness,
           total_records - count(total_amount) AS total_amount_completeness,
           count(*) FILTER (total_amount <= 0) AS positive_amounts,
           count(*) FILTER (sku_count <= 0) AS positive_counts,
           count(*) FILTER (order_date_time > TIMESTAMP '2026-01-05') AS date_validation,
           count(*) FILTER (amount * 100 < units OR amount > units * 10000) AS price_consistency
    FROM (VALUES ('raw'), ('clean')) AS stages (stage)
    LEFT JOIN lines ON stages.stage = lines.stage
    GROUP BY stages.stage
)
SELECT stage, check_name,
       CASE WHEN violation_count = 0 THEN 'PASS'
            WHEN check_name = 'price_consistency' THEN 'WARN' ELSE 'FAIL' END AS status,
       violation_count, total_records
FROM (UNPIVOT counts ON COLUMNS(* EXCLUDE (stage, total_records))
      INTO NAME check_name VALUE violation_count)
