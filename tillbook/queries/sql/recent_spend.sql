SELECT mobile_number, sum(total_amount) AS spend
FROM silver_orders
WHERE order_date_time >= (SELECT max(order_date_time) FROM silver_orders) - INTERVAL 30 DAY
GROUP BY mobile_number
