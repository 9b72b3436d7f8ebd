SELECT customer.customer_name, sum(total_amount)::DOUBLE AS recent_spend
FROM silver_customers AS customer JOIN silver_orders USING (mobile_number)
WHERE order_date_time >= TIMESTAMP '2025-12-06'
GROUP BY customer_id, customer.customer_name
ORDER BY sum(total_amount) DESC, customer_id
LIMIT 10
