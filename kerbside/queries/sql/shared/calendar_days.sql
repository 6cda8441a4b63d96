-- Every day from the first to the last trip or weather date.
SELECT unnest(generate_series(min(day), max(day), INTERVAL 1 DAY))::DATE AS full_date
FROM (
    SELECT unnest([lpep_pickup_datetime::DATE, lpep_dropoff_datetime::DATE]) AS day
    FROM taxi_trips
    WHERE lpep_pickup_datetime IS NOT NULL AND lpep_dropoff_datetime IS NOT NULL
    UNION ALL
    SELECT local_date FROM station_observations
)
