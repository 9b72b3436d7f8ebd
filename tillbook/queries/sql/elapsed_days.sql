SELECT floor(date_sub('microsecond', order_date_time, loaded_at) / 86400e6)::BIGINT
           AS days_until_loaded,
       count(*) AS row_count
FROM screened_lines
WHERE reason IS NULL
GROUP BY ALL
