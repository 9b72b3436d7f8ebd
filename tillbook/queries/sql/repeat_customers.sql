WITH buyers AS (
    SELECT mobile_number, count(DISTINCT order_id) AS number_of_orders
    FROM silver_orders
    GROUP BY mobile_number
)
SELECT customer_name, number_of_orders
FROM buyers LEFT JOIN silver_customers USING (mobile_number)
WHERE number_of_orders > 1
