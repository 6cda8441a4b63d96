SELECT vendor_id, lpep_pickup_datetime, lpep_dropoff_datetime, pu_location_id, do_location_id,
    trip_distance, total_amount, dq_status, source_file, silver_at
FROM archived_trips
WHERE coalesce(dq_status, '') NOT IN ('PASS', 'WARN', 'FAIL')
