WITH RECURSIVE holdings AS (
    SELECT DISTINCT customer_id, if(length(mobile_number) = 10, mobile_number, NULL) AS number
    FROM standardized_customer_records
    WHERE customer_id <> ''
), links AS (
    SELECT customer_id AS a, min(customer_id) OVER (PARTITION BY number) AS b
    FROM holdings
    WHERE number IS NOT NULL
), neighbours AS (
    SELECT a, b FROM links UNION SELECT b, a FROM links
), reached (customer_id, origin) AS (
    SELECT customer_id, customer_id FROM holdings
    UNION
    SELECT b, origin FROM reached JOIN neighbours ON a = customer_id WHERE origin < b
), members AS (
    SELECT customer_id, min(origin) AS group_id FROM reached GROUP BY customer_id
), sizes AS (
    SELECT group_id, count(DISTINCT customer_id) AS group_size,
           count(DISTINCT number) AS group_mobiles
    FROM members JOIN holdings USING (customer_id)
    GROUP BY group_id
)
SELECT * FROM members JOIN sizes USING (group_id)
