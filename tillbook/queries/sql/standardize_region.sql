SELECT raw.region AS raw_value, count(*) AS row_count, record.region AS value
FROM raw_customers AS raw JOIN standardized_customer_records AS record USING (_row_order)
GROUP BY ALL
