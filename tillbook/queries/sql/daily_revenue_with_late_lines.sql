WITH lines AS (
    SELECT *, loaded_at > order_date_time + INTERVAL 72 HOUR AS is_late
    FROM loaded_silver_lines
    WHERE region IS NOT NULL
)
SELECT order_date_time::DATE AS order_date, region, count(*) AS line_count,
       sum(total_amount)::DOUBLE AS revenue, count(*) FILTER (is_late) AS late_lines,
       sum(if(is_late, total_amount, 0))::DOUBLE AS late_revenue
FROM lines
GROUP BY ALL
