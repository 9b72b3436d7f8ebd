SELECT *
FROM (SELECT * FROM clean_updates UNION ALL BY NAME SELECT * FROM clean_customers)
QUALIFY row_number() OVER (
    PARTITION BY customer_id ORDER BY exported_at DESC NULLS LAST, update_no DESC) = 1
