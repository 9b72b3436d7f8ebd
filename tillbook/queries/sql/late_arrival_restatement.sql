WITH lines AS (
    SELECT *,
           loaded_at >= date_trunc('month', order_date_time) + INTERVAL '1 month 1 day' AS is_late
    FROM loaded_silver_lines
)
SELECT month, count(*) AS line_count, count(*) FILTER (is_late) AS late_lines,
       sum(if(is_late, 0, total_amount))::DOUBLE AS revenue_at_close,
       sum(total_amount)::DOUBLE AS final_revenue, max(loaded_at) AS last_loaded_at
FROM lines
GROUP BY month
