SELECT row_number() OVER (ORDER BY spend DESC, customer_name NULLS LAST, mobile_number, region)
           AS position,
       mobile_number, spend::DOUBLE AS recent_spend, customer_name, region
FROM recent_spend LEFT JOIN silver_customers USING (mobile_number)
