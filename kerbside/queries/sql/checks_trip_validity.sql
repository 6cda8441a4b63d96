WITH findings AS (
    SELECT trip_distance >= 0 AS trip_distance_not_negative,
        passenger_count >= 0 AS passenger_count_not_negative,
        fare_amount >= 0 AS fare_amount_not_negative,
        total_amount >= 0 AS total_amount_not_negative,
        passenger_count <> 0 AS passenger_count_not_zero,
        passenger_count <= 9 AS passenger_count_plausible,
        trip_distance <= 200 AS trip_distance_plausible,
        pu_location_id BETWEEN 1 AND 265 AS pickup_zone_in_range,
        do_location_id BETWEEN 1 AND 265 AS dropoff_zone_in_range,
        vendor_id IN (1, 2, 6) AS vendor_id_in_domain,
        ratecode_id BETWEEN 1 AND 6 OR ratecode_id = 99 AS ratecode_in_domain,
        payment_type BETWEEN 0 AND 6 AS payment_type_in_domain,
        trip_type IN (1, 2) AS trip_type_in_domain,
        store_and_fwd_flag IN ('Y', 'N') AS store_and_fwd_flag_in_domain,
        strftime(lpep_pickup_datetime, '%Y-%m') = regexp_extract_all(source_file, '\d{4}-\d\d')[1]
            AS pickup_month_matches_source_file
    FROM taxi_trips
), measured AS (
    SELECT check_name, count(*) FILTER (NOT holds) AS failed_rows, count(*) AS total_rows,
        if(check_name IN ('trip_distance_not_negative', 'passenger_count_not_negative'), 0, 5)
            AS threshold_pct
    FROM findings UNPIVOT INCLUDE NULLS (holds FOR check_name IN (COLUMNS(*)))
    GROUP BY check_name
)
SELECT check_name, failed_rows::BIGINT AS failed_rows, total_rows::BIGINT AS total_rows,
    (2000000 * failed_rows + total_rows) // nullif(2 * total_rows, 0) / 1e4 AS failed_pct,
    threshold_pct::DOUBLE AS threshold_pct,
    CASE WHEN failed_rows = 0 THEN 'PASS'
        WHEN 100 * failed_rows <= threshold_pct * total_rows THEN 'WARN' ELSE 'FAIL' END AS status
FROM measured
