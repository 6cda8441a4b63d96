WITH findings AS (
    SELECT lpep_dropoff_datetime >= lpep_pickup_datetime AS dropoff_after_pickup,
        lpep_dropoff_datetime <> lpep_pickup_datetime AS duration_not_zero,
        epoch(lpep_dropoff_datetime - lpep_pickup_datetime) <= 86400 AS duration_under_24_hours,
        row_number() OVER (
            PARTITION BY struct_update(trip, ingestion_time := NULL, source_file := NULL)
        ) = 1 AS no_exact_duplicate_rows,
        vendor_id <> 6 OR passenger_count IS NULL AS vendor6_dispatch_fields_stay_null,
        list_count([passenger_count, ratecode_id, payment_type, trip_type,
            length(store_and_fwd_flag), congestion_surcharge]) % 6 = 0
            AS dispatch_fields_null_as_a_set
    FROM taxi_trips trip
), measured AS (
    SELECT check_name, count(*) FILTER (NOT holds) AS failed_rows, count(*) AS total_rows,
        if(contains(check_name, 'dispatch'), 0, 5) AS threshold_pct
    FROM findings UNPIVOT INCLUDE NULLS (holds FOR check_name IN (COLUMNS(*)))
    GROUP BY check_name
)
SELECT check_name, failed_rows::BIGINT AS failed_rows, total_rows::BIGINT AS total_rows,
    (2000000 * failed_rows + total_rows) // nullif(2 * total_rows, 0) / 1e4 AS failed_pct,
    threshold_pct::DOUBLE AS threshold_pct,
    CASE WHEN failed_rows = 0 THEN 'PASS'
        WHEN 100 * failed_rows <= threshold_pct * total_rows THEN 'WARN' ELSE 'FAIL' END AS status
FROM measured
