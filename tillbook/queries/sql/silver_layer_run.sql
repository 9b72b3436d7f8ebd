WITH sizes (dataset, initial_records, silver_records, original_columns, enriched_columns) AS (
    SELECT 'customers', (SELECT count(*) FROM raw_customers), count(*), 4, 9 FROM silver_customers
    UNION ALL
    SELECT 'orders', (SELECT count(*) FROM raw_order_lines), count(*), 6, 22 FROM silver_orders
)
SELECT dataset, initial_records, total_records AS final_records,
       initial_records - total_records AS records_removed, silver_records,
       original_columns, enriched_columns, total_checks, checks_passed, issues_count,
       status, overall_status
FROM sizes JOIN validation_summary USING (dataset)
