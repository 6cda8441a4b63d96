WITH codes AS (
    SELECT unnest(['vendor', 'ratecode', 'payment_type', 'trip_type']) AS code_set,
        unnest([vendor_id, ratecode_id, payment_type, trip_type]) AS code,
        count(*) OVER () AS all_rows
    FROM taxi_trips
)
SELECT code_set, code, ifnull(min(label), 'Unknown') AS label, count(label) > 0 AS listed,
    count(*) AS trips, (200000 * count(*) + all_rows) // (2 * all_rows) / 1e3 AS pct
FROM codes LEFT JOIN code_labels USING (code_set, code)
GROUP BY code_set, code, all_rows
