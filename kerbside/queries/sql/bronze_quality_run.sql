WITH trips AS (
    SELECT (count(*) = 0)::BIGINT AS table_not_empty,
        count(*) - count(source_file) AS source_file_recorded,
        count(*) - count(lpep_pickup_datetime) AS pickup_datetime_not_null,
        count(*) - count(lpep_dropoff_datetime) AS dropoff_datetime_not_null,
        count(*) - count(pu_location_id) AS pickup_zone_not_null,
        count(*) - count(do_location_id) AS dropoff_zone_not_null,
        count(*) FILTER (trip_distance < 0) AS trip_distance_not_negative,
        count(*) FILTER (passenger_count < 0) AS passenger_count_not_negative,
        count(DISTINCT pu_location_id) FILTER (
            pu_location_id NOT IN (SELECT location_id FROM newest_zones)
        ) AS pickup_zone_exists_in_lookup,
        count(DISTINCT do_location_id) FILTER (
            do_location_id NOT IN (SELECT location_id FROM newest_zones)
        ) AS dropoff_zone_exists_in_lookup
    FROM taxi_trips
), zones AS (
    SELECT (count(*) = 0)::BIGINT AS table_not_empty,
        count(*) - count(source_file) AS source_file_recorded,
        count(*) - count(location_id) AS location_id_not_null,
        count(location_id) - count(DISTINCT location_id) AS location_id_unique
    FROM taxi_zones
), weather AS (
    SELECT (count(*) = 0)::BIGINT AS table_not_empty,
        count(*) - count(nullif(trim(source_file_month, ' '), '')) AS source_file_recorded,
        count(*) - count(nullif(trim(date_text, ' '), '')) AS date_not_null,
        count(nullif(trim(date_text, ' '), '')) - count(observed_at) AS date_parses,
        count(observed_at) - count(DISTINCT observed_at) AS one_row_per_hour
    FROM station_rows
), wide AS (
    SELECT 'taxi_trips' AS table_name, * FROM trips
    UNION ALL BY NAME SELECT 'taxi_zones' AS table_name, * FROM zones
    UNION ALL BY NAME SELECT 'weather_hourly' AS table_name, * FROM weather
)
SELECT *, if(failed_rows = 0, 'PASS', 'FAIL') AS status,
    if(max(failed_rows) OVER () > 0, 'stop', 'continue') AS verdict
FROM (UNPIVOT wide ON COLUMNS(* EXCLUDE table_name) INTO NAME check_name VALUE failed_rows)
