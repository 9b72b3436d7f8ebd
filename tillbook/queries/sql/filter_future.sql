SELECT * EXCLUDE (raw, loaded_at, reason)
FROM screened_lines
WHERE order_date_time <= TIMESTAMP '2026-01-05'
