SELECT DISTINCT ON (record.customer_id) record.customer_id, _row_order, _source_file
FROM raw_customers JOIN standardized_customer_records AS record USING (_row_order)
ORDER BY _row_order
