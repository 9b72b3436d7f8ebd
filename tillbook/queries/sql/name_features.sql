SELECT name_length, word_count, count(*) AS row_count FROM silver_customers GROUP BY ALL
