SELECT * FROM clean_orders QUALIFY order_date_time >= max(order_date_time) OVER () - INTERVAL 30 DAY
