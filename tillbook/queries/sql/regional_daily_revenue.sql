-- Every region's revenue on every date from the first to the last with regional sales.
WITH sales AS (
    SELECT region, order_date, sum(total_amount) AS revenue
    FROM silver_orders
    WHERE region IS NOT NULL
    GROUP BY ALL
), grid AS (
    SELECT region, unnest((SELECT generate_series(min(order_date), max(order_date), INTERVAL 1 DAY)
                           FROM sales))::DATE AS order_date
    FROM (SELECT DISTINCT region FROM sales)
)
SELECT region, order_date, coalesce(revenue, 0) AS revenue
FROM grid LEFT JOIN sales USING (region, order_date)
