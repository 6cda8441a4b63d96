WITH findings AS (
    SELECT source_file,
        lpep_pickup_datetime IS NULL OR lpep_dropoff_datetime IS NULL AS times_not_null,
        pu_location_id IS NULL OR do_location_id IS NULL AS zones_not_null,
        trip_distance < 0 AS trip_distance_not_negative,
        lpep_pickup_datetime > lpep_dropoff_datetime AS dropoff_after_pickup,
        fare_amount > 0 AND trip_distance = 0 AS fare_implies_some_distance
    FROM taxi_trips
), measured AS (
    SELECT source_file, check_name, count(*) FILTER (offends) AS failed_rows,
        count(*) AS total_rows, if(contains(check_name, '_not_'), 0, 5) AS threshold_pct
    FROM findings UNPIVOT INCLUDE NULLS (offends FOR check_name IN (COLUMNS(* EXCLUDE source_file)))
    GROUP BY source_file, check_name
)
SELECT source_file, check_name,
    failed_rows::BIGINT AS failed_rows, total_rows::BIGINT AS total_rows,
    (2000000 * failed_rows + total_rows) // nullif(2 * total_rows, 0) / 1e4 AS failed_pct,
    threshold_pct::DOUBLE AS threshold_pct,
    CASE WHEN failed_rows = 0 THEN 'PASS'
        WHEN 100 * failed_rows <= threshold_pct * total_rows THEN 'WARN' ELSE 'FAIL' END AS status
FROM measured
