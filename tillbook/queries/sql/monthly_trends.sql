SELECT strftime(order_date, '%Y-%m') AS month, count(DISTINCT order_id) AS total_orders,
       sum(total_amount)::DOUBLE AS total_revenue
FROM silver_orders
GROUP BY ALL
