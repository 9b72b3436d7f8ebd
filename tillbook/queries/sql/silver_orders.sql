SELECT line.*, customer_name, region, region_group,
       TIMESTAMP '2026-01-05' AS _enriched_at, '1.0' AS _enrichment_version
FROM line_features AS line LEFT JOIN silver_customers USING (mobile_number)
