WITH attempts(attempt, run_time, visible_run) AS (
    VALUES (1, TIMESTAMP '2025-12-01', TIMESTAMP '2025-12-01'),
           (2, TIMESTAMP '2026-01-05', TIMESTAMP '2025-12-01'),
           (3, TIMESTAMP '2026-01-05', TIMESTAMP '2026-01-05')
), runs AS (
    SELECT DISTINCT run_time FROM attempts
), records AS (
    SELECT record.customer_id, _ingestion_timestamp
    FROM standardized_customer_records AS record JOIN raw_customers USING (_row_order)
    WHERE record.mobile_number IS NOT NULL
), sizes AS (
    SELECT run_time, 'silver_customers' AS table_name, count(DISTINCT customer_id) AS row_total,
           NULL AS revenue
    FROM runs LEFT JOIN records ON epoch_us(_ingestion_timestamp) <= epoch_us(run_time)
    GROUP BY run_time
    UNION ALL
    SELECT run_time, 'silver_orders', coalesce(sum(line_count), 0)::BIGINT,
           coalesce(sum(total_revenue::DECIMAL(38, 4)), 0)::DOUBLE
    FROM runs LEFT JOIN snapshot_history ON run_id = strftime(run_time, '%Y%m%d_%H%M%S')
    GROUP BY run_time
)
SELECT attempt, own.table_name, own.run_time = visible_run AS published,
       own.row_total AS snapshot_rows, visible.row_total AS sql_rows, visible.revenue AS sql_revenue
FROM attempts
JOIN sizes AS own USING (run_time)
JOIN sizes AS visible ON visible.run_time = visible_run AND visible.table_name = own.table_name
