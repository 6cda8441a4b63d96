SELECT vendor_id, lpep_pickup_datetime, lpep_dropoff_datetime, pickup_zone AS pu_location_id,
    dropoff_zone AS do_location_id, trip_distance, total_amount, fare_amount, source_file,
    ingestion_time, failures AS fail_reasons
FROM trip_issues
WHERE preference = 1 AND NOT usable
