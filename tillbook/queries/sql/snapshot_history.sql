WITH runs AS (
    SELECT unnest([TIMESTAMP '2025-11-01', TIMESTAMP '2025-12-01', TIMESTAMP '2026-01-05'])
        AS run_time
), customers AS (
    SELECT run_time, arg_min(record.mobile_number, _row_order) AS mobile_number
    FROM standardized_customer_records AS record
    JOIN raw_customers USING (_row_order)
    JOIN runs ON epoch_us(_ingestion_timestamp) <= epoch_us(run_time)
    WHERE record.customer_id IS NOT NULL AND record.mobile_number IS NOT NULL
    GROUP BY run_time, record.customer_id
)
SELECT strftime(run_time, '%Y%m%d_%H%M%S') AS run_id, strftime(order_date_time, '%Y-%m') AS month,
       count(*) AS line_count, count(DISTINCT order_id) AS total_orders,
       sum(total_amount)::DOUBLE AS total_revenue
FROM screened_lines
JOIN runs ON loaded_at <= run_time AND order_date_time <= run_time
LEFT JOIN customers USING (run_time, mobile_number)
WHERE reason IS NULL
GROUP BY ALL
