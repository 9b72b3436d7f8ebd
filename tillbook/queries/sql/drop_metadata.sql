SELECT COLUMNS('^[^_].*') FROM raw_order_lines
