WITH files AS (
    SELECT 'customers' AS dataset, * FROM customer_csv_files
    UNION ALL
    SELECT 'orders', * FROM order_xml_files
)
SELECT dataset, file_name, make_timestamp(epoch_us(delivered_at)) AS delivered_at,
       first(file_name) OVER same_text AS original_name,
       make_timestamp(epoch_us(first(files.delivered_at) OVER same_text)) AS first_delivered
FROM files
WHERE file_text <> ''
WINDOW same_text AS (PARTITION BY dataset, file_text ORDER BY files.delivered_at, file_name)
QUALIFY file_name <> original_name
