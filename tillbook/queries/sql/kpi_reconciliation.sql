WITH counts AS (
    SELECT kpi, records_count AS memory_rows,
           (SELECT count(*) FROM sql_kpi_suite WHERE kpi = summary.kpi) AS sql_rows
    FROM kpi_summary AS summary
)
SELECT *, if(memory_rows = sql_rows, 'CONSISTENT', 'INCONSISTENT') AS status FROM counts
