SELECT customer.region, sum(total_amount)::DOUBLE AS regional_revenue
FROM silver_customers AS customer JOIN silver_orders USING (mobile_number)
GROUP BY customer.region
