WITH looked_back AS (
    SELECT *, list_sort(list(revenue) OVER (
        PARTITION BY region, dayofweek(order_date) ORDER BY order_date
        ROWS BETWEEN 8 PRECEDING AND 1 PRECEDING)) AS earlier
    FROM regional_daily_revenue
), compared AS (
    SELECT *, if(len(earlier) = 8, (earlier[4] + earlier[5]) * 0.5, NULL) AS usual FROM looked_back
)
SELECT region, order_date, revenue::DOUBLE AS revenue, usual::DOUBLE AS usual_revenue,
       CASE WHEN coalesce(usual, 0) = 0 THEN NULL WHEN revenue > 2 * usual THEN 'high'
            WHEN 2 * revenue < usual THEN 'low' ELSE 'normal' END AS flag
FROM compared
