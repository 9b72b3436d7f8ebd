SELECT mobile_number, spend::DOUBLE AS recent_spend
FROM recent_spend
ORDER BY spend DESC, mobile_number
LIMIT 10
