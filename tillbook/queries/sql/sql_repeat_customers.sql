SELECT customer.customer_name, count(DISTINCT order_id) AS number_of_orders
FROM silver_customers AS customer JOIN silver_orders USING (mobile_number)
GROUP BY customer_id, customer.customer_name
HAVING number_of_orders > 1
