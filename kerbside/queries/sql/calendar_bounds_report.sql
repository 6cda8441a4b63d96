WITH trip_days AS (
    SELECT unnest([lpep_pickup_datetime::DATE, lpep_dropoff_datetime::DATE]) AS day
    FROM taxi_trips
    WHERE lpep_pickup_datetime IS NOT NULL AND lpep_dropoff_datetime IS NOT NULL
)
SELECT min(full_date) AS date_from, max(full_date) AS date_to, nullif(count(*), 0) AS span_days,
    sum((isodow(full_date) >= 6)::INT)::BIGINT AS weekend_days, span_days <= 18262 AS within_guard,
    (SELECT min(day) FROM trip_days) AS trips_from,
    (SELECT max(day) FROM trip_days) AS trips_to,
    (SELECT min(local_date) FROM station_observations) AS weather_from,
    (SELECT max(local_date) FROM station_observations) AS weather_to
FROM calendar_days
