SELECT strftime(order_date_time, '%Y-%m') AS month, count(DISTINCT loaded_at::DATE) AS load_days,
       count(*) AS line_count, count(DISTINCT order_id) AS total_orders,
       sum(total_amount)::DOUBLE AS total_revenue
FROM screened_lines LEFT JOIN clean_customers USING (mobile_number)
WHERE reason IS NULL
GROUP BY month
