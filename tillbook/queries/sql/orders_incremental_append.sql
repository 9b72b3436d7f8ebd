SELECT year(loaded_at)::INT AS batch_year, month, count(*) AS line_count,
       count(DISTINCT order_id) AS total_orders, sum(total_amount)::DOUBLE AS total_revenue
FROM loaded_silver_lines
GROUP BY ALL
