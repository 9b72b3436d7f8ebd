WITH daily AS (
    SELECT mobile_number, order_date, sum(total_amount) AS spend FROM silver_orders GROUP BY ALL
), counted_on AS (
    SELECT mobile_number, spend, order_date + unnest(range(30))::INT AS as_of_date FROM daily
)
SELECT as_of_date,
       row_number() OVER (PARTITION BY as_of_date ORDER BY sum(spend) DESC, mobile_number)::INT
           AS position,
       mobile_number, sum(spend)::DOUBLE AS recent_spend
FROM counted_on
WHERE as_of_date IN (SELECT order_date FROM daily)
GROUP BY as_of_date, mobile_number
QUALIFY position <= 10
