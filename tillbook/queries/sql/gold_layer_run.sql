WITH measures (table_name, measure) AS (
    SELECT kpi, coalesce(amount, order_count) FROM kpi_rows
    UNION ALL
    SELECT 'customer_segmentation', total_spent FROM customer_segmentation
    UNION ALL
    SELECT 'product_analysis', total_revenue FROM product_analysis
    UNION ALL
    SELECT 'seasonal_analysis_'
           || CASE dimension WHEN 'month' THEN 'monthly' WHEN 'day_of_week' THEN 'dow'
                             ELSE 'hourly' END || '_trends', total_amount
    FROM seasonal_trends
    UNION ALL
    SELECT unnest(['repeat_customers', 'monthly_trends', 'regional_revenue', 'top_customers_30d',
                   'customer_segmentation', 'product_analysis', 'seasonal_analysis_monthly_trends',
                   'seasonal_analysis_dow_trends', 'seasonal_analysis_hourly_trends']), NULL
)
SELECT table_name, count(measure) AS records_count, records_count > 0 AS data_available,
       coalesce(sum(measure::DECIMAL(38, 4)), 0)::DOUBLE AS control_total
FROM measures
GROUP BY table_name
