WITH items AS (
    SELECT *, count(*) OVER (PARTITION BY sku_id) AS orders FROM basket_items
)
SELECT a.sku_id AS sku_a, b.sku_id AS sku_b, count(*) AS orders_together,
       a.orders AS orders_a, b.orders AS orders_b,
       count(*) / a.orders AS confidence_a_to_b, count(*) / b.orders AS confidence_b_to_a,
       count(*) * (SELECT count(DISTINCT order_id) FROM items) / (a.orders * b.orders) AS lift
FROM items AS a JOIN items AS b ON a.order_id = b.order_id AND a.sku_id < b.sku_id
GROUP BY sku_a, sku_b, orders_a, orders_b
HAVING count(*) >= 5
