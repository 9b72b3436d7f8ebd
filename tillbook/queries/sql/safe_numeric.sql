SELECT raw.total_amount AS raw_value, count(*) AS row_count, total_amount AS value
FROM screened_lines
GROUP BY ALL
