SELECT bucket::INT AS month, line_count, total_amount FROM seasonal_trends WHERE dimension = 'month'
