SELECT region, sum(total_amount)::DOUBLE AS regional_revenue
FROM silver_orders
WHERE region IS NOT NULL
GROUP BY region
