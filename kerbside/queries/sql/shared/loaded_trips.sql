-- Bronze after the landed files with new names have been loaded.
SELECT * FROM taxi_trips
UNION ALL
SELECT * REPLACE (
        try_cast(trunc(ratecode_id) AS INT) AS ratecode_id,
        try_cast(trunc(passenger_count) AS INT) AS passenger_count,
        try_cast(trunc(payment_type) AS INT) AS payment_type,
        try_cast(trunc(trip_type) AS INT) AS trip_type
    )
FROM landed_trips
WHERE source_file NOT IN (
    SELECT split_part(source_file, '/', -1) FROM taxi_trips WHERE source_file IS NOT NULL
)
