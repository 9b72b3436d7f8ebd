-- `levenshtein` counts bytes, so each pair's characters are first mapped to one byte each.
WITH people AS (
    SELECT customer_id, right(mobile_number, 10) AS local_number, lower(customer_name) AS name
    FROM clean_customers
    WHERE customer_name <> '' AND length(mobile_number) >= 10
), pairs AS (
    SELECT a.customer_id AS customer_id_a, b.customer_id AS customer_id_b, a.local_number,
           array_to_string(list_distinct(regexp_extract_all(a.name || b.name, '(?s).')), '')
               AS used,
           array_to_string(list_transform(range(1, 128), lambda code: chr(code::INT)), '') AS bytes,
           levenshtein(translate(a.name, used, bytes), translate(b.name, used, bytes))::INT
               AS name_distance
    FROM people AS a
    JOIN people AS b ON a.local_number = b.local_number AND a.customer_id < b.customer_id
)
SELECT customer_id_a, customer_id_b, local_number, name_distance FROM pairs WHERE name_distance <= 2
