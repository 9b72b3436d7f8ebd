SELECT mobile_number, sum(total_amount)::DOUBLE AS total_spent,
       total_spent / count(*) AS avg_order_value, count(*) AS order_count,
       min(order_date_time) AS first_order, max(order_date_time) AS last_order,
       date_sub('day', first_order, last_order) AS customer_lifetime_days
FROM silver_orders
GROUP BY mobile_number
