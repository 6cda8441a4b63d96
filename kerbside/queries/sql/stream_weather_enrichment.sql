SELECT lpep_pickup_datetime::DATE AS pickup_date,
    CASE WHEN rain IS NULL THEN 'unknown' WHEN rain > 0 THEN 'wet' ELSE 'dry' END AS rain_state,
    count(*) AS trips, avg(fare_amount) AS average_fare, avg(temperature_2m) AS average_temperature
FROM timed_trips LEFT JOIN station_hours ON hour_utc = date_trunc('hour', pickup_utc)
WHERE lpep_pickup_datetime IS NOT NULL
GROUP BY ALL
