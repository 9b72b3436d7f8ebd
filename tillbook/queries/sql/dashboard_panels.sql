SELECT 'customer_regions' AS panel, region AS label, customers::DOUBLE AS value, share_pct
FROM customer_region_share
UNION ALL
SELECT 'monthly_revenue', month, total_revenue, NULL FROM monthly_trends
UNION ALL
SELECT 'regional_revenue', region, regional_revenue, NULL FROM regional_revenue
UNION ALL
SELECT 'top_customers', customer_name, recent_spend, NULL FROM head_n
