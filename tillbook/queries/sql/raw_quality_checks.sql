SELECT 'customers' AS dataset, * EXCLUDE (stage) FROM customer_checks WHERE stage = 'raw'
UNION ALL
SELECT 'orders', * EXCLUDE (stage) FROM order_checks WHERE stage = 'raw'
