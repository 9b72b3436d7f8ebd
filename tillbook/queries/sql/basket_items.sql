SELECT DISTINCT order_id, sku_id FROM clean_orders WHERE order_id <> '' AND sku_id <> ''
