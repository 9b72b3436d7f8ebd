SELECT * EXCLUDE (name_length, word_count, region_group) FROM silver_customers
