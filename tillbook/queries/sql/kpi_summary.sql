SELECT kpi, (SELECT count(*) FROM kpi_rows WHERE kpi = names.kpi) AS records_count,
       EXISTS (SELECT * FROM kpi_rows WHERE kpi = names.kpi) AS data_available
FROM unnest(['repeat_customers', 'monthly_trends', 'regional_revenue', 'top_customers_30d'])
    AS names (kpi)
