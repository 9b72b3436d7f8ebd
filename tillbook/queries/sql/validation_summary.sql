WITH checks AS (
    SELECT 'customers' AS dataset, * FROM validate_customers
    UNION ALL
    SELECT 'orders', * FROM validate_orders
)
SELECT dataset, max(total_records) AS total_records, count(*) AS total_checks,
       count(*) FILTER (status = 'PASS') AS checks_passed,
       count(*) FILTER (status = 'FAIL' AND check_name SIMILAR TO '.*_(completeness|uniqueness)')
           AS issues_count,
       if(bool_or(status = 'FAIL'), 'FAIL', 'PASS') AS status,
       (SELECT if(bool_or(status = 'FAIL'), 'FAIL', 'PASS') FROM checks) AS overall_status
FROM checks
GROUP BY dataset
