SELECT vendor_id, lpep_pickup_datetime, lpep_dropoff_datetime, pu_location_id, do_location_id,
    trip_distance, total_amount, count(*) AS copies, count(*) - 1 AS excess_rows,
    count(DISTINCT struct_update(trip, ingestion_time := NULL, source_file := NULL)) AS versions,
    count(DISTINCT source_file) AS files, min(fare_amount) AS min_fare, max(fare_amount) AS max_fare
FROM taxi_trips trip
GROUP BY ALL
HAVING count(*) > 1
