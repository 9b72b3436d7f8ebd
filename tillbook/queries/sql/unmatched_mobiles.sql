WITH unmatched AS (
    SELECT mobile_number, count(*) AS line_count, count(DISTINCT order_id) AS number_of_orders,
           sum(total_amount)::DOUBLE AS revenue, max(order_date_time) AS last_order
    FROM clean_orders ANTI JOIN clean_customers USING (mobile_number)
    GROUP BY mobile_number
)
SELECT unmatched.*, count(customer_id) AS candidate_count,
       if(count(customer_id) = 1, min(customer_id), NULL) AS suggested_customer_id
FROM unmatched
LEFT JOIN clean_customers AS customer
    ON right(unmatched.mobile_number, 10) = right(customer.mobile_number, 10)
GROUP BY ALL
