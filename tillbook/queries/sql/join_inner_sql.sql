SELECT customer_id, customer.customer_name, count(*) AS line_count,
       sum(total_amount)::DOUBLE AS spend
FROM silver_customers AS customer JOIN silver_orders USING (mobile_number)
GROUP BY ALL
