WITH ends AS (
    SELECT *, zone NOT IN (SELECT location_id FROM newest_zones) AS unmatched
    FROM (
        SELECT unnest(['pickup', 'dropoff']) AS role, unnest([pickup_zone, dropoff_zone]) AS zone
        FROM valid_trips
    )
), measured(check_name, failed_rows, total_rows, threshold_pct) AS (
    SELECT role || '_zone_exists_in_lookup', count(DISTINCT zone) FILTER (unmatched),
        count(DISTINCT zone), 0
    FROM ends GROUP BY role
    UNION ALL
    SELECT 'trips_with_unmatched_' || role || '_zone', count(*) FILTER (unmatched), count(*), 100
    FROM ends GROUP BY role
    UNION ALL
    SELECT 'trip_hour_has_weather',
        count(DISTINCT hour_utc) FILTER (hour_utc NOT IN (SELECT hour_utc FROM station_hours)),
        count(DISTINCT hour_utc), 5
    FROM valid_trips
)
SELECT check_name, failed_rows::BIGINT AS failed_rows, total_rows::BIGINT AS total_rows,
    (2000000 * failed_rows + total_rows) // nullif(2 * total_rows, 0) / 1e4 AS failed_pct,
    threshold_pct::DOUBLE AS threshold_pct,
    CASE WHEN failed_rows = 0 THEN 'PASS'
        WHEN 100 * failed_rows <= threshold_pct * total_rows THEN 'WARN' ELSE 'FAIL' END AS status
FROM measured
