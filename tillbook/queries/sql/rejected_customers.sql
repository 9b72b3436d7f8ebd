WITH keyed AS (
    SELECT _row_order,
           first(_row_order) OVER same_id AS kept_row_order,
           [customer_name, mobile_number, region]
               IS DISTINCT FROM first([customer_name, mobile_number, region]) OVER same_id
               AS conflicts
    FROM standardized_customer_records
    WHERE _row_order IS NOT NULL AND customer_id IS NOT NULL AND mobile_number IS NOT NULL
    WINDOW same_id AS (PARTITION BY customer_id ORDER BY _row_order)
)
SELECT _row_order, customer_id, customer_name, mobile_number, region,
       if(kept_row_order IS NULL, 'missing_key', 'duplicate_id') AS reason,
       kept_row_order, conflicts
FROM raw_customers LEFT JOIN keyed USING (_row_order)
WHERE _row_order IS DISTINCT FROM kept_row_order
