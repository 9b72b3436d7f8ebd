WITH entries AS (
    SELECT *, [customer_name, mobile_number, region] AS details
    FROM (SELECT * FROM clean_updates UNION ALL BY NAME SELECT * FROM clean_customers)
    QUALIFY row_number() OVER (PARTITION BY customer_id, exported_at ORDER BY update_no DESC) = 1
), changes AS (
    SELECT * FROM entries
    QUALIFY details IS DISTINCT FROM
        lag(details) OVER (PARTITION BY customer_id ORDER BY exported_at NULLS FIRST)
)
SELECT customer_id, row_number() OVER in_turn::INT AS version_no,
       customer_name, mobile_number, region, exported_at AS valid_from,
       lead(exported_at) OVER in_turn AS valid_to, valid_to IS NULL AS is_current
FROM changes
WINDOW in_turn AS (PARTITION BY customer_id ORDER BY exported_at NULLS FIRST)
