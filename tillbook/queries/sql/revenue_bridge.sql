WITH amounts (step, at_time, amount) AS (
    SELECT 'order', order_date_time, order_amount FROM order_headers
    UNION ALL
    SELECT 'distinct', order_date_time, total_amount FROM (SELECT DISTINCT * FROM clean_orders)
    UNION ALL
    SELECT 'line', order_date_time, total_amount FROM clean_orders
    UNION ALL
    SELECT 'reported', order_date_time, total_amount FROM silver_orders
    UNION ALL
    SELECT 'unmatched', order_date_time, total_amount FROM silver_orders WHERE region IS NULL
    UNION ALL
    SELECT 'joined', order_date_time, total_amount
    FROM silver_orders JOIN silver_customers USING (mobile_number)
)
SELECT strftime(at_time, '%Y-%m') AS month,
       sum(if(step = 'order', amount, 0))::DOUBLE AS order_revenue,
       sum(if(step = 'distinct', amount, 0))::DOUBLE AS distinct_line_revenue,
       sum(if(step = 'line', amount, 0))::DOUBLE AS line_revenue,
       sum(if(step = 'reported', amount, 0))::DOUBLE AS reported_revenue,
       sum(if(step = 'unmatched', amount, 0))::DOUBLE AS unmatched_revenue,
       sum(if(step = 'joined', amount, 0))::DOUBLE AS sql_joined_revenue
FROM amounts
GROUP BY ALL
