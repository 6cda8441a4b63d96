SELECT fare_amount, count(*) AS row_count,
    count(DISTINCT (vendor_id, lpep_pickup_datetime, lpep_dropoff_datetime, pu_location_id,
        do_location_id, total_amount)) AS trips,
    count(DISTINCT pu_location_id) AS pickup_zones, avg(seconds) AS average_seconds,
    min(lpep_pickup_datetime) AS first_pickup, max(lpep_pickup_datetime) AS last_pickup
FROM charged_trips
WHERE fare_amount > 100 AND trip_distance = 0 AND seconds < 60
GROUP BY fare_amount
