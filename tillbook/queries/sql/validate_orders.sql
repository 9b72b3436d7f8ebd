SELECT * EXCLUDE (stage) FROM order_checks WHERE stage = 'clean'
