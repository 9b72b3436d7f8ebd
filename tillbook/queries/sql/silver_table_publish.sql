WITH customer_columns AS (
    SELECT {'rows': count(*), 'filled': count(COLUMNS(*)), 'type': typeof(min(COLUMNS(*))),
            'length': sum(length(COLUMNS(*)::VARCHAR))} AS "\0"
    FROM silver_customers
), order_columns AS (
    SELECT {'rows': count(*), 'filled': count(COLUMNS(*)), 'type': typeof(min(COLUMNS(*))),
            'length': sum(length(COLUMNS(*)::VARCHAR))} AS "\0"
    FROM silver_orders
), measured AS (
    SELECT 'silver_customers' AS table_name, * FROM (UNPIVOT customer_columns ON COLUMNS(*))
    UNION ALL
    SELECT 'silver_orders', * FROM (UNPIVOT order_columns ON COLUMNS(*))
)
SELECT table_name, name AS column_name, value.rows AS row_count,
       value.rows - value.filled AS null_count,
       if(value.type = 'VARCHAR', coalesce(value.length, 0), NULL)::BIGINT AS total_length
FROM measured
