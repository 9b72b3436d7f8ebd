WITH lines AS (
    SELECT *, row_number() OVER () AS line_id FROM clean_orders
), placed AS (
    SELECT line_id, order_date_time, total_amount, arg_min(region, customer_id) AS held_in
    FROM lines
    LEFT JOIN customer_history AS version
        ON nullif(lines.mobile_number, '') = version.mobile_number
        AND order_date_time >= coalesce(valid_from, '-infinity')
        AND order_date_time < coalesce(valid_to, 'infinity')
    GROUP BY ALL
)
SELECT strftime(order_date_time, '%Y-%m') AS month, coalesce(held_in, 'Unmatched') AS region,
       count(*) AS line_count, sum(total_amount)::DOUBLE AS revenue
FROM placed
GROUP BY ALL
