SELECT *,
       order_date_time::DATE AS order_date,
       year(order_date_time)::INT AS order_year,
       month(order_date_time)::INT AS order_month,
       quarter(order_date_time)::INT AS order_quarter,
       day(order_date_time)::INT AS order_day,
       dayname(order_date_time) AS order_day_of_week,
       hour(order_date_time)::INT AS order_hour,
       week(order_date_time)::INT AS order_week,
       total_amount::DOUBLE / sku_count::DOUBLE AS avg_item_price,
       CASE WHEN total_amount < 100 THEN 'Small' WHEN total_amount < 500 THEN 'Medium'
            WHEN total_amount < 1000 THEN 'Large' ELSE 'VIP' END AS order_size_category,
       ['Night', 'Morning', 'Afternoon', 'Evening'][hour(order_date_time) // 6 + 1] AS time_of_day
FROM clean_orders
