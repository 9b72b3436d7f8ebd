-- Each number's segment per year, and over all years where order_year is null.
WITH spend AS (
    SELECT order_year, mobile_number, sum(total_amount) AS spent
    FROM silver_orders
    GROUP BY GROUPING SETS ((mobile_number), (mobile_number, order_year))
), positions AS (
    SELECT order_year, list(spent ORDER BY spent) AS sorted,
           list_transform([8, 5, 2], lambda tenths: tenths * (count(*) - 1)) AS tenfold
    FROM spend
    GROUP BY order_year
), quantiles AS (
    SELECT order_year, list_transform(tenfold, lambda p:
        sorted[p // 10 + 1] * (10 - p % 10) + sorted[(p + 9) // 10 + 1] * (p % 10)) AS tenfold
    FROM positions
)
SELECT spend.*,
       CASE WHEN spent * 10 >= tenfold[1] THEN 'VIP' WHEN spent * 10 >= tenfold[2] THEN 'Regular'
            WHEN spent * 10 >= tenfold[3] THEN 'Occasional' ELSE 'New' END AS segment
FROM spend JOIN quantiles ON spend.order_year IS NOT DISTINCT FROM quantiles.order_year
