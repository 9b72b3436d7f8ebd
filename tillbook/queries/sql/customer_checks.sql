-- The customer checks, before and after cleaning.
WITH customers AS (
    SELECT 'raw' AS stage, customer_id, customer_name, mobile_number, region FROM raw_customers
    UNION ALL
    SELECT 'clean', * FROM clean_customers
), counts AS (
    SELECT stages.stage, count(customers.stage) AS total_records,
           total_records - count(customer_id) AS customer_id_completeness,
           total_records - count(customer_name) AS customer_name_completeness,
           total_records - count(mobile_number) AS mobile_number_completeness,
           total_records - count(region) AS region_completeness,
           total_records - count(DISTINCT customer_id) - sign(customer_id_completeness)
               AS customer_id_uniqueness,
           total_records - count(*) FILTER (regexp_full_match(mobile_number, '\p{Nd}{10}'))
               AS mobile_format,
           total_records - count(*) FILTER (region IN ('North', 'South', 'East', 'West', 'Unknown'))
               AS region_validation
    FROM (VALUES ('raw'), ('clean')) AS stages (stage)
    LEFT JOIN customers ON stages.stage = customers.stage
    GROUP BY stages.stage
)
SELECT stage, check_name, if(violation_count = 0, 'PASS', 'FAIL') AS status,
       violation_count, total_records
FROM (UNPIVOT counts ON COLUMNS(* EXCLUDE (stage, total_records))
      INTO NAME check_name VALUE violation_count)
