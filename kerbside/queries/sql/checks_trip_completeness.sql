WITH findings AS (
    SELECT lpep_pickup_datetime IS NULL AS pickup_datetime_not_null,
        lpep_dropoff_datetime IS NULL AS dropoff_datetime_not_null,
        pu_location_id IS NULL AS pickup_zone_not_null,
        do_location_id IS NULL AS dropoff_zone_not_null,
        source_file IS NULL AS source_file_recorded,
        trip_distance IS NULL AS trip_distance_not_null,
        fare_amount IS NULL AS fare_amount_not_null,
        total_amount IS NULL AS total_amount_not_null,
        vendor_id IS NULL AS vendor_id_not_null,
        ingestion_time IS NULL AS ingestion_time_recorded,
        vendor_id <> 6 AND passenger_count IS NULL AS passenger_count_not_null
    FROM taxi_trips
), measured AS (
    SELECT check_name, count(*) FILTER (offends) AS failed_rows, count(*) AS total_rows,
        if(check_name SIMILAR TO '(pickup|dropoff|source)_.*', 0, 5) AS threshold_pct
    FROM findings UNPIVOT INCLUDE NULLS (offends FOR check_name IN (COLUMNS(*)))
    GROUP BY check_name
    UNION ALL SELECT 'table_not_empty', (count(*) = 0)::INT, 1, 0 FROM taxi_trips
)
SELECT check_name, failed_rows::BIGINT AS failed_rows, total_rows::BIGINT AS total_rows,
    (2000000 * failed_rows + total_rows) // nullif(2 * total_rows, 0) / 1e4 AS failed_pct,
    threshold_pct::DOUBLE AS threshold_pct,
    CASE WHEN failed_rows = 0 THEN 'PASS'
        WHEN 100 * failed_rows <= threshold_pct * total_rows THEN 'WARN' ELSE 'FAIL' END AS status
FROM measured
