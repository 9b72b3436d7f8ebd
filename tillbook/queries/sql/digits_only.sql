SELECT raw.mobile_number AS raw_value, count(*) AS row_count, mobile_number AS value
FROM screened_lines
GROUP BY ALL
