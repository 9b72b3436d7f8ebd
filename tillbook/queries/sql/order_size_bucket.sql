SELECT order_size_category, count(*) AS row_count FROM line_features GROUP BY ALL
