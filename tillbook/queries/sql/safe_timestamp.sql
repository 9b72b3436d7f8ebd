SELECT raw.order_date_time AS raw_value, count(*) AS row_count, order_date_time AS value
FROM screened_lines
GROUP BY ALL
