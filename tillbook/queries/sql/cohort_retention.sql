WITH orders AS (
    SELECT *, date_trunc('month', min(order_date_time) OVER (PARTITION BY mobile_number)) AS cohort
    FROM order_headers
    WHERE mobile_number <> ''
), cohorts AS (
    SELECT cohort, count(DISTINCT mobile_number) AS cohort_size FROM orders GROUP BY cohort
)
SELECT strftime(cohort, '%Y-%m') AS cohort_month,
       date_diff('month', cohort, order_date_time)::INT AS months_since, cohort_size,
       count(DISTINCT mobile_number) AS active_buyers, active_buyers / cohort_size AS retention,
       sum(order_amount)::DOUBLE AS revenue
FROM orders JOIN cohorts USING (cohort)
GROUP BY cohort_month, months_since, cohort_size
