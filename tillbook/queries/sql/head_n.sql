SELECT * FROM top_customers_30d ORDER BY recent_spend DESC, customer_name NULLS LAST LIMIT 5
