SELECT bucket AS day_of_week, line_count, total_amount
FROM seasonal_trends
WHERE dimension = 'day_of_week'
