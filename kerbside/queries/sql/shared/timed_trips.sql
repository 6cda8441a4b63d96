-- Bronze trips with their times in UTC. A repeated wall-clock time takes the earlier instant.
SELECT *,
    timezone('UTC', least(
        timezone('America/New_York', lpep_pickup_datetime),
        timezone('America/New_York', lpep_pickup_datetime - INTERVAL 1 HOUR) + INTERVAL 1 HOUR
    )) AS pickup_utc,
    timezone('UTC', least(
        timezone('America/New_York', lpep_dropoff_datetime),
        timezone('America/New_York', lpep_dropoff_datetime - INTERVAL 1 HOUR) + INTERVAL 1 HOUR
    )) AS dropoff_utc
FROM judged_trips
