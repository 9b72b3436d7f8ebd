WITH lines AS (
    SELECT strftime(order_date, '%Y-%m') AS period, coalesce(region_group, 'Unmatched') AS area,
           order_size_category AS size, time_of_day AS daytime, order_id, total_amount
    FROM silver_orders
)
SELECT coalesce(period, 'ALL') AS month, coalesce(area, 'ALL') AS region_group,
       coalesce(size, 'ALL') AS order_size_category, coalesce(daytime, 'ALL') AS time_of_day,
       count(*) AS line_count, count(DISTINCT order_id) AS total_orders,
       sum(total_amount)::DOUBLE AS total_revenue
FROM lines
GROUP BY CUBE (period, area, size, daytime)
HAVING count(*) > 0
