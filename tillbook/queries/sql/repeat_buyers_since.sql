WITH orders AS (
    SELECT mobile_number, order_id, min(order_date_time) AS placed FROM clean_orders GROUP BY ALL
)
SELECT mobile_number, count(*) AS number_of_orders, min(placed) AS first_order,
       min(placed, 2)[2] AS repeat_since
FROM orders
GROUP BY mobile_number
HAVING count(*) > 1
