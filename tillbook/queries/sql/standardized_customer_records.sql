-- Every record of the register and of the later exports, with cleaned fields.
WITH records AS (
    SELECT _row_order, NULL AS update_no, NULL AS exported_at,
           customer_id, customer_name, mobile_number, region
    FROM raw_customers
    UNION ALL
    SELECT NULL, update_no, make_timestamp(epoch_us(exported_at)),
           customer_id, customer_name, mobile_number, region
    FROM customer_updates
), stripped AS (
    SELECT *, list_transform(
        [customer_id, customer_name, region],
        lambda field: regexp_replace(field, '^[\t-\r\x85\pZ]+|[\t-\r\x85\pZ]+$', '', 'g')
    ) AS fields
    FROM records
)
SELECT _row_order, update_no, exported_at,
       fields[1] AS customer_id,
       CASE WHEN fields[2] = '' THEN '' ELSE array_to_string(list_transform(
           regexp_extract_all(fields[2], '[\p{Lu}\p{Ll}\p{Lt}]+|[^\p{Lu}\p{Ll}\p{Lt}]+'),
           lambda word: upper(word[1]) || lower(word[2:])
       ), '') END AS customer_name,
       regexp_replace(mobile_number, '\P{Nd}', '', 'g') AS mobile_number,
       CASE lower(fields[3]) WHEN 'north' THEN 'North' WHEN 'south' THEN 'South'
            WHEN 'east' THEN 'East' WHEN 'west' THEN 'West' ELSE 'Unknown' END AS region
FROM stripped
