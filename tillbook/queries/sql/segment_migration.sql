WITH yearly AS (
    SELECT * FROM spend_segments WHERE order_year IS NOT NULL
)
SELECT coalesce(earlier.order_year, later.order_year - 1) AS from_year,
       coalesce(earlier.segment, 'Inactive') AS from_segment,
       coalesce(later.segment, 'Inactive') AS to_segment,
       count(*) AS buyers,
       coalesce(sum(earlier.spent), 0)::DOUBLE AS spend_before,
       coalesce(sum(later.spent), 0)::DOUBLE AS spend_after
FROM yearly AS earlier
FULL JOIN yearly AS later
    ON earlier.mobile_number = later.mobile_number AND earlier.order_year + 1 = later.order_year
WHERE from_year IN (SELECT order_year FROM yearly INTERSECT SELECT order_year - 1 FROM yearly)
GROUP BY ALL
