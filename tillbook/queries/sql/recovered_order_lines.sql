WITH reread AS (
    SELECT * REPLACE (try_strptime(
        regexp_replace(raw.order_date_time, '^[\t-\r\x85\pZ]+|[\t-\r\x85\pZ]+$', '', 'g'),
        ['%d/%m/%Y', '%d/%m/%Y %H:%M', '%d/%m/%Y %H:%M:%S']) AS order_date_time)
    FROM screened_lines
    WHERE reason = 'bad_time'
)
SELECT * EXCLUDE (raw, loaded_at, reason)
FROM reread
WHERE order_date_time <= TIMESTAMP '2026-01-05'
