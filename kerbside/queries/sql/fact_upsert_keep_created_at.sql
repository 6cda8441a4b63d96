WITH early AS (
    SELECT DISTINCT ON (silver_key) *, date_trunc('hour', pickup_utc) AS hour_utc
    FROM timed_trips
    WHERE ingestion_time < '2026-05-01'
    ORDER BY preference
), stored AS (
    SELECT *, TIMESTAMP '2026-05-01' AS run_at, hour_utc IN (
        SELECT hour_utc FROM station_observations WHERE ingestion_timestamp < '2026-05-01'
    ) AS has_weather
    FROM early
    WHERE usable
    UNION ALL BY NAME
    SELECT *, TIMESTAMP '2026-07-01' AS run_at,
        hour_utc IN (SELECT hour_utc FROM station_observations) AS has_weather
    FROM valid_trips
)
SELECT vendor_id, lpep_pickup_datetime, lpep_dropoff_datetime, pu_location_id, do_location_id,
    trip_distance, total_amount, last(fare_amount ORDER BY run_at) AS fare_amount,
    last(if(has_weather, strftime(hour_utc, '%Y%m%d%H'), NULL) ORDER BY run_at) AS weather_key,
    min(run_at) AS created_at,
    list(has_weather ORDER BY run_at) = [false, true] AS weather_repaired
FROM stored
GROUP BY ALL
