SELECT * EXCLUDE (stage) FROM customer_checks WHERE stage = 'clean'
