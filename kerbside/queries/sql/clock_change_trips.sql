SELECT lpep_pickup_datetime, lpep_dropoff_datetime, pickup_utc, dropoff_utc,
    date_diff('second', lpep_pickup_datetime, lpep_dropoff_datetime) AS wall_seconds,
    date_diff('second', pickup_utc, dropoff_utc) AS elapsed_seconds, count(*) AS trips
FROM timed_trips
WHERE wall_seconds <> elapsed_seconds
GROUP BY ALL
