WITH sales AS (
    SELECT region, sku_id, sum(total_amount) AS amount
    FROM silver_orders
    WHERE region IS NOT NULL AND sku_id <> ''
    GROUP BY ALL
), ranked AS (
    SELECT *, row_number() OVER ranking AS position, sum(amount) OVER ranking AS so_far,
           sum(amount) OVER (PARTITION BY region) AS total
    FROM sales
    WINDOW ranking AS (PARTITION BY region ORDER BY amount DESC, sku_id)
)
SELECT region, sku_id, amount::DOUBLE AS revenue, position,
       so_far::DOUBLE / total::DOUBLE AS cumulative_share,
       CASE WHEN so_far - amount < total * 0.8 THEN 'A'
            WHEN so_far - amount < total * 0.95 THEN 'B' ELSE 'C' END AS abc_class
FROM ranked
