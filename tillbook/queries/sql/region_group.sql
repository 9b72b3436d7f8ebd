SELECT region_group, count(*) AS row_count FROM silver_customers GROUP BY ALL
