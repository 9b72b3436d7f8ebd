WITH months AS (
    SELECT region, strftime(order_date, '%Y-%m') AS month, sum(revenue) AS total
    FROM regional_daily_revenue
    GROUP BY ALL
)
SELECT region, month, total::DOUBLE AS revenue,
       total::DOUBLE / nullif(lag(total, 1) OVER history, 0) AS month_ratio,
       total::DOUBLE / nullif(lag(total, 12) OVER history, 0) AS year_ratio,
       sum(total) OVER (PARTITION BY region, month[:4] ORDER BY month)::DOUBLE AS year_to_date,
       total::DOUBLE / nullif(sum(total) OVER (PARTITION BY month), 0) AS region_share
FROM months
WINDOW history AS (PARTITION BY region ORDER BY month)
