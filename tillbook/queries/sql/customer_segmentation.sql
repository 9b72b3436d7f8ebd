SELECT buyer.*, segment, customer_name, region
FROM customer_lifetime AS buyer
JOIN spend_segments USING (mobile_number)
LEFT JOIN silver_customers USING (mobile_number)
WHERE order_year IS NULL
