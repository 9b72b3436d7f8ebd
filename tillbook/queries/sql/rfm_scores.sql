WITH buyers AS (
    SELECT mobile_number,
           date_sub('day', max(order_date_time), TIMESTAMP '2026-01-05') AS recency_days,
           count(*) AS frequency, sum(order_amount) AS spend, count(*) OVER () AS n
    FROM order_headers
    WHERE mobile_number <> ''
    GROUP BY mobile_number
)
SELECT mobile_number, recency_days, frequency, spend::DOUBLE AS monetary,
       (1 + 5 * (rank() OVER (ORDER BY recency_days DESC) - 1) // n)::INT AS r_score,
       (1 + 5 * (rank() OVER (ORDER BY frequency) - 1) // n)::INT AS f_score,
       (1 + 5 * (rank() OVER (ORDER BY spend) - 1) // n)::INT AS m_score
FROM buyers
