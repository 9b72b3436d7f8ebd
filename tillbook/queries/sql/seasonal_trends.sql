WITH buckets AS (
    SELECT unnest(['month', 'day_of_week', 'hour_of_day']) AS dimension,
           unnest([order_month::VARCHAR, order_day_of_week, order_hour::VARCHAR]) AS bucket,
           total_amount
    FROM silver_orders
)
SELECT dimension, bucket, count(*) AS line_count, sum(total_amount)::DOUBLE AS total_amount
FROM buckets
GROUP BY ALL
