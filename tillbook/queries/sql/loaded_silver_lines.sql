-- The silver rows together with the time at which their line was loaded.
SELECT order_id, order_date_time, strftime(order_date_time, '%Y-%m') AS month,
       total_amount, region, loaded_at
FROM screened_lines LEFT JOIN clean_customers USING (mobile_number)
WHERE reason IS NULL
