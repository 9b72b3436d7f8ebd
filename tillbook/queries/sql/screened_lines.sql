-- Every raw line with its typed fields and the reason, if any, for which cleaning drops it.
WITH stripped AS (
    SELECT raw, list_transform(
        [order_id, sku_id, sku_count, total_amount, order_date_time],
        lambda field: regexp_replace(field, '^[\t-\r\x85\pZ]+|[\t-\r\x85\pZ]+$', '', 'g')
    ) AS fields
    FROM raw_order_lines AS raw
), taken_apart AS (
    SELECT raw, fields,
           list_transform(fields[3:4], lambda number: CASE
               WHEN regexp_full_match(number, '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?')
               THEN try_cast(number AS DECIMAL(18, 4)) END) AS numbers,
           regexp_extract(
               fields[5],
               '^(\d{4}-\d\d-\d\d)(?:[T ]([01]\d|2[0-3]):([0-5]\d)(?::([0-5]\d)(?:\.(\d+))?)?'
               || '(?:Z|([+-])([01]\d|2[0-3]):([0-5]\d))?)?$',
               ['day', 'hh', 'mm', 'ss', 'fraction', 'sign', 'zone_hh', 'zone_mm']) AS t
    FROM stripped
), typed AS (
    SELECT raw,
           fields[1] AS order_id,
           regexp_replace(raw.mobile_number, '\P{Nd}', '', 'g') AS mobile_number,
           CASE WHEN t.day >= '0001' THEN try_cast(t.day AS DATE)::TIMESTAMP END
               + to_hours(('0' || t.hh)::INT) + to_minutes(('0' || t.mm)::INT)
               + to_seconds(('0' || t.ss)::INT) + to_microseconds(rpad(t.fraction, 6, '0')::INT)
               - to_minutes((t.sign || '1')::INT
                            * (('0' || t.zone_hh)::INT * 60 + ('0' || t.zone_mm)::INT))
               AS order_date_time,
           fields[2] AS sku_id,
           numbers[1] AS sku_count,
           numbers[2] AS total_amount,
           make_timestamp(epoch_us(raw._ingestion_timestamp)) AS loaded_at
    FROM taken_apart
)
SELECT *, CASE
    WHEN raw.order_id IS NULL OR raw.mobile_number IS NULL OR raw.order_date_time IS NULL
        THEN 'missing_key'
    WHEN coalesce(sku_count, 0) <= 0 THEN 'bad_count'
    WHEN coalesce(total_amount, 0) <= 0 THEN 'bad_amount'
    WHEN order_date_time IS NULL THEN 'bad_time'
    WHEN order_date_time > TIMESTAMP '2026-01-05' THEN 'future_time'
END AS reason
FROM typed
