SELECT raw._source_file, raw._xml_order_index, raw.order_id, raw.mobile_number,
       raw.order_date_time, raw.sku_id, raw.sku_count, raw.total_amount, reason
FROM screened_lines
WHERE reason IS NOT NULL
