WITH records AS (
    SELECT 'summary' AS section, * FROM executive_summary
    UNION ALL BY NAME SELECT 'repeat_customers' AS section, * FROM repeat_customers
    UNION ALL BY NAME SELECT 'monthly_trends' AS section, * FROM monthly_trends
    UNION ALL BY NAME SELECT 'regional_revenue' AS section, * FROM regional_revenue
    UNION ALL BY NAME SELECT 'top_customers_30d' AS section, * FROM top_customers_30d
)
SELECT section, TIMESTAMP '2026-01-05' AS report_date, customer_name, month, region,
       number_of_orders, total_orders, total_revenue, regional_revenue, recent_spend,
       repeat_customers, regions_covered
FROM records
