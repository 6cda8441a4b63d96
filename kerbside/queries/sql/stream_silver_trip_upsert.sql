SELECT vendor_id, lpep_pickup_datetime, lpep_dropoff_datetime, pickup_zone AS pu_location_id,
    dropoff_zone AS do_location_id, trip_distance, total_amount, fare_amount, ingestion_time,
    source_file, count(*) OVER (PARTITION BY silver_key) AS copies, NOT usable AS quarantined
FROM judged_trips
QUALIFY preference = 1
