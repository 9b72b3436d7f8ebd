WITH sides AS (
    SELECT *, true AS in_memory FROM kpi_rows
    UNION ALL
    SELECT *, false FROM sql_kpi_suite
)
SELECT kpi, label, order_count, amount,
       count(*) FILTER (in_memory) AS memory_rows, count(*) FILTER (NOT in_memory) AS sql_rows
FROM sides
GROUP BY ALL
HAVING memory_rows <> sql_rows
