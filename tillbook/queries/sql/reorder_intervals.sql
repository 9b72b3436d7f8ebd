WITH gaps AS (
    SELECT mobile_number, row_number() OVER in_turn AS order_no,
           date_sub('microsecond', lag(order_date_time) OVER in_turn, order_date_time) AS gap
    FROM order_headers
    WHERE mobile_number <> ''
    WINDOW in_turn AS (PARTITION BY mobile_number ORDER BY order_date_time, order_id)
)
SELECT mobile_number, count(*) AS order_count,
       max(gap) FILTER (order_no = 2) / 86400e6 AS first_gap_days,
       sum(gap) / count(gap) / 86400e6 AS mean_gap_days,
       median(gap) / 86400e6 AS median_gap_days,
       max(gap) / 86400e6 AS max_gap_days
FROM gaps
GROUP BY mobile_number
HAVING count(*) > 1
