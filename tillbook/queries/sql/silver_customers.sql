SELECT *,
       length(customer_name)::INT AS name_length,
       len(regexp_extract_all(customer_name, '[^\t-\r\x85\pZ]+'))::INT AS word_count,
       if(region = 'Unknown', 'Other', region || 'ern') AS region_group,
       TIMESTAMP '2026-01-05' AS _enriched_at,
       '1.0' AS _enrichment_version
FROM clean_customers
