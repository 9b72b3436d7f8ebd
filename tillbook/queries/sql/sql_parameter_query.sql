WITH questions (set_no, wanted, from_time, to_time) AS (
    VALUES (1, 'West', DATE '2025-01-01', DATE '2026-01-01'),
           (2, 'Unknown', DATE '2023-01-01', DATE '2024-07-01'),
           (3, 'West'' OR ''1''=''1', DATE '2023-01-01', DATE '2026-01-01')
)
SELECT set_no, count(order_id) AS line_count, count(DISTINCT order_id) AS total_orders,
       coalesce(sum(total_amount), 0)::DOUBLE AS total_revenue
FROM questions
LEFT JOIN silver_orders ON region = wanted AND order_date >= from_time AND order_date < to_time
GROUP BY set_no
