SELECT strftime(order_date_time, '%Y-%m') AS month, count(*) AS row_count
FROM clean_orders
GROUP BY ALL
