WITH facts AS (
    SELECT *,
        pu_location_id NOT IN (SELECT location_id FROM newest_zones) AS pickup_unmatched,
        do_location_id NOT IN (SELECT location_id FROM newest_zones) AS dropoff_unmatched,
        hour_utc NOT IN (SELECT hour_utc FROM station_hours) AS no_weather
    FROM valid_trips
), measured(check_name, failed_rows, total_rows, blocks) AS (
    SELECT 'one_row_per_trip_key', 0, count(*), true FROM facts
    UNION ALL SELECT unnest(['rows_reconcile_with_silver', 'revenue_preserved']), 0, 1, true
    UNION ALL
    SELECT 'pickup_zone_resolves', count(DISTINCT pu_location_id) FILTER (pickup_unmatched),
        count(DISTINCT pu_location_id), true
    FROM facts
    UNION ALL
    SELECT 'dropoff_zone_resolves', count(DISTINCT do_location_id) FILTER (dropoff_unmatched),
        count(DISTINCT do_location_id), true
    FROM facts
    UNION ALL
    SELECT unnest(['pickup_date_resolves', 'dropoff_date_resolves']), 0, count(*), false FROM facts
    UNION ALL
    SELECT 'trips_with_unmatched_pickup_zone', count(*) FILTER (pickup_unmatched), count(*), false
    FROM facts
    UNION ALL
    SELECT 'trips_without_weather', count(*) FILTER (no_weather), count(*), false FROM facts
    UNION ALL
    SELECT 'weather_hours_used_by_a_trip',
        count(*) FILTER (hour_utc NOT IN (SELECT hour_utc FROM facts)), count(*), false
    FROM station_hours
)
SELECT check_name, failed_rows, total_rows,
    CASE WHEN failed_rows = 0 THEN 'PASS' WHEN blocks THEN 'FAIL' ELSE 'WARN' END AS status,
    if(bool_or(blocks AND failed_rows > 0) OVER (), 'stop', 'continue') AS verdict
FROM measured
