SELECT order_id, mobile_number, order_date_time, sku_id, sku_count, total_amount
FROM screened_lines
WHERE reason IS NULL
