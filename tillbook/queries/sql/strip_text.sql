SELECT raw.sku_id AS raw_value, count(*) AS row_count, sku_id AS value
FROM screened_lines
GROUP BY ALL
