SELECT line.*, customer_name, region
FROM clean_orders AS line LEFT JOIN clean_customers USING (mobile_number)
