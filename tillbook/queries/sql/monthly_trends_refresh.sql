WITH lines AS (
    SELECT *, loaded_at >= TIMESTAMP '2025-11-15' AS is_new FROM loaded_silver_lines
)
SELECT month, count(DISTINCT order_id) AS total_orders, sum(total_amount)::DOUBLE AS total_revenue,
       sum(total_amount) FILTER (NOT is_new)::DOUBLE AS previous_revenue,
       CASE WHEN bool_and(is_new) THEN 'inserted' WHEN bool_or(is_new) THEN 'updated'
            ELSE 'unchanged' END AS action
FROM lines
GROUP BY month
