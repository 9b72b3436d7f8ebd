WITH heads AS (
    SELECT order_id, mobile_number, order_date_time, total_amount AS order_amount
    FROM clean_orders
    WHERE order_id <> ''
    QUALIFY row_number() OVER (
        PARTITION BY order_id ORDER BY order_date_time, mobile_number, total_amount) = 1
), contents AS (
    SELECT order_id, count(*) AS line_count, sum(sku_count)::DOUBLE AS total_units,
           count(DISTINCT nullif(sku_id, '')) AS distinct_skus,
           count(DISTINCT (mobile_number, order_date_time, total_amount)) = 1 AS is_consistent
    FROM clean_orders
    GROUP BY order_id
)
SELECT * FROM heads JOIN contents USING (order_id)
