SELECT customer_name, region, recent_spend
FROM top_k LEFT JOIN silver_customers USING (mobile_number)
