WITH checks AS (
    SELECT 'customers' AS dataset, * FROM customer_checks
    UNION ALL BY NAME
    SELECT 'orders' AS dataset, * FROM order_checks
)
SELECT replace(stage, 'clean', 'cleaned') AS stage, dataset, check_name, status, violation_count,
       total_records,
       CASE WHEN check_name = 'mobile_format' THEN total_records - violation_count END
           AS valid_count,
       CASE WHEN status <> 'FAIL' THEN NULL
            WHEN check_name LIKE '%_completeness'
                THEN check_name[:-14] || ' has ' || violation_count || ' null values'
            WHEN check_name = 'customer_id_uniqueness'
                THEN 'Found ' || violation_count || ' duplicate customer IDs' END AS issue,
       if(bool_or(status = 'FAIL') OVER (PARTITION BY stage, dataset), 'FAIL', 'PASS')
           AS dataset_status
FROM checks
