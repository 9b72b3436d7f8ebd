SELECT latest.* EXCLUDE (update_no),
       CASE WHEN earlier.customer_id IS NULL THEN 'inserted'
            WHEN [latest.customer_name, latest.mobile_number, latest.region] IS DISTINCT FROM
                 [earlier.customer_name, earlier.mobile_number, earlier.region] THEN 'updated'
            ELSE 'unchanged' END AS action
FROM current_customers AS latest
LEFT JOIN clean_customers AS earlier ON latest.customer_id = earlier.customer_id
