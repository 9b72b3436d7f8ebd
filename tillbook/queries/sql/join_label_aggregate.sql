SELECT buyer.*, customer_name, region
FROM (SELECT mobile_number, count(*) AS line_count FROM clean_orders GROUP BY ALL) AS buyer
LEFT JOIN clean_customers USING (mobile_number)
