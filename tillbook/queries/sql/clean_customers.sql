SELECT customer_id, customer_name, mobile_number, region
FROM standardized_customer_records
WHERE _row_order IS NOT NULL AND customer_id IS NOT NULL AND mobile_number IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY _row_order) = 1
