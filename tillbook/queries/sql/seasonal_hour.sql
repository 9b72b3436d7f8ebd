SELECT bucket::INT AS hour_of_day, line_count, total_amount
FROM seasonal_trends
WHERE dimension = 'hour_of_day'
