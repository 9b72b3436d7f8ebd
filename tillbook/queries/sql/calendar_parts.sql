SELECT order_date, order_year, order_month, order_quarter, order_day, order_day_of_week,
       order_hour, order_week, count(*) AS row_count
FROM line_features
GROUP BY ALL
