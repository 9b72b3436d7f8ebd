WITH shared AS (
    SELECT mobile_number, count(*) AS customer_count, count(DISTINCT region) AS region_count,
           min(customer_id) AS first_customer_id
    FROM clean_customers
    GROUP BY mobile_number
    HAVING count(*) > 1
)
SELECT mobile_number, customer_count, region_count, first_customer_id,
       count(order_id) AS line_count, line_count * (customer_count - 1) AS extra_lines,
       (coalesce(sum(total_amount), 0) * (customer_count - 1))::DOUBLE AS extra_revenue
FROM shared LEFT JOIN clean_orders USING (mobile_number)
GROUP BY mobile_number, customer_count, region_count, first_customer_id
