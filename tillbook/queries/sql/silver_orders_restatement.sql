WITH earlier AS (
    SELECT mobile_number, customer_name, region FROM clean_customers
), later AS (
    SELECT mobile_number, customer_name, region FROM current_customers
), differences AS (
    (FROM earlier EXCEPT ALL FROM later) UNION (FROM later EXCEPT ALL FROM earlier)
)
SELECT mobile_number, customer_name, region, count(*) AS line_count,
       sum(total_amount)::DOUBLE AS revenue,
       mobile_number IN (SELECT mobile_number FROM differences) AS restated
FROM clean_orders LEFT JOIN later USING (mobile_number)
GROUP BY mobile_number, customer_name, region
