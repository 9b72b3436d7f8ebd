SELECT customer_id, customer_name, mobile_number, region,
       if(count(order_id) = 0, 'never_ordered', 'lapsed') AS status,
       max(order_date_time) AS last_order, count(DISTINCT order_id) AS number_of_orders
FROM clean_customers LEFT JOIN clean_orders USING (mobile_number)
GROUP BY ALL
HAVING last_order IS NULL OR last_order < TIMESTAMP '2025-10-07'
