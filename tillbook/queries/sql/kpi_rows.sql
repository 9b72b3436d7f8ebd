SELECT 'monthly_trends' AS kpi, month AS label, total_orders AS order_count, total_revenue AS amount
FROM monthly_trends
UNION ALL
SELECT 'repeat_customers', customer_name, number_of_orders, NULL FROM repeat_customers
UNION ALL
SELECT 'regional_revenue', region, NULL, regional_revenue FROM regional_revenue
UNION ALL
SELECT 'top_customers_30d', customer_name, NULL, recent_spend FROM top_customers_30d
