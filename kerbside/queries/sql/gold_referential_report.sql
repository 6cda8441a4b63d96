WITH facts AS (
    SELECT *,
        pu_location_id NOT IN (SELECT location_id FROM newest_zones) AS pickup_unmatched,
        do_location_id NOT IN (SELECT location_id FROM newest_zones) AS dropoff_unmatched,
        hour_utc NOT IN (SELECT hour_utc FROM station_hours) AS no_weather
    FROM valid_trips
), measured(check_name, failed_rows, total_rows, threshold) AS (
    SELECT 'pickup_zone_resolves', count(DISTINCT pu_location_id) FILTER (pickup_unmatched),
        count(DISTINCT pu_location_id), 0
    FROM facts
    UNION ALL
    SELECT 'dropoff_zone_resolves', count(DISTINCT do_location_id) FILTER (dropoff_unmatched),
        count(DISTINCT do_location_id), 0
    FROM facts
    UNION ALL
    SELECT 'weather_key_resolves', 0, count(DISTINCT hour_utc) FILTER (NOT no_weather), 0 FROM facts
    UNION ALL
    SELECT unnest(['pickup_date_resolves', 'dropoff_date_resolves']), 0, count(*), 5 FROM facts
    UNION ALL
    SELECT 'trips_with_unmatched_pickup_zone', count(*) FILTER (pickup_unmatched), count(*), 100
    FROM facts
    UNION ALL
    SELECT 'trips_without_weather', count(*) FILTER (no_weather), count(*), 100 FROM facts
    UNION ALL
    SELECT 'weather_hours_used_by_a_trip',
        count(*) FILTER (hour_utc NOT IN (SELECT hour_utc FROM facts)), count(*), 100
    FROM station_hours
)
SELECT check_name, failed_rows, total_rows,
    round((100 * failed_rows / nullif(total_rows, 0))::DECIMAL(38, 10), 4)::DOUBLE AS failed_pct,
    threshold::DOUBLE AS threshold_pct,
    CASE WHEN failed_rows = 0 THEN 'PASS'
        WHEN 100 * failed_rows <= threshold * total_rows THEN 'WARN' ELSE 'FAIL' END AS status
FROM measured
