SELECT customer_id, customer_name, mobile_number, region, exported_at, update_no
FROM standardized_customer_records
WHERE update_no IS NOT NULL AND customer_id IS NOT NULL AND mobile_number IS NOT NULL
