SELECT vendor_id, lpep_pickup_datetime, lpep_dropoff_datetime, pu_location_id, do_location_id,
    trip_distance, total_amount, fare_amount, source_file, failures || warnings AS issues,
    CASE WHEN len(failures) > 0 THEN 'FAIL' WHEN len(warnings) > 0 THEN 'WARN' ELSE 'PASS' END
        AS dq_status
FROM trip_issues
