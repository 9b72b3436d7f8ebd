SELECT region, count(*) AS line_count, sum(total_amount)::DOUBLE AS revenue,
       min(order_date_time) AS first_order, max(order_date_time) AS last_order
FROM silver_orders
GROUP BY region
