SELECT * EXCLUDE (raw, loaded_at, reason)
FROM screened_lines
WHERE sku_count > 0 AND total_amount > 0 AND order_date_time IS NOT NULL
