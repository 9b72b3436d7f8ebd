WITH cells AS (
    SELECT 'customers' AS dataset, column_name, value
    FROM raw_customers UNPIVOT INCLUDE NULLS (
        value FOR column_name IN (customer_id, customer_name, mobile_number, region))
    UNION ALL
    SELECT 'orders', column_name, value
    FROM raw_order_lines UNPIVOT INCLUDE NULLS (value FOR column_name IN (
        order_id, mobile_number, order_date_time, sku_id, sku_count, total_amount))
), counted AS (
    SELECT *, count(value) OVER (PARTITION BY dataset, column_name, value) AS frequency,
           regexp_replace(value, '^[\t-\r\x85\pZ]+|[\t-\r\x85\pZ]+$', '', 'g') AS stripped
    FROM cells
), fields (dataset, column_name) AS (
    SELECT 'customers', unnest(['customer_id', 'customer_name', 'mobile_number', 'region'])
    UNION ALL
    SELECT 'orders', unnest(['order_id', 'mobile_number', 'order_date_time', 'sku_id', 'sku_count',
                             'total_amount'])
)
SELECT dataset, column_name, count(frequency) AS row_count, row_count - count(value) AS null_count,
       count(*) FILTER (stripped = '') AS blank_count,
       count(*) FILTER (stripped NOT IN ('', value)) AS padded_count,
       count(DISTINCT value) AS distinct_count, max(length(value))::INT AS max_length,
       first(value ORDER BY frequency DESC, value) AS top_value,
       coalesce(max(frequency), 0) AS top_count
FROM fields LEFT JOIN counted USING (dataset, column_name)
GROUP BY dataset, column_name
