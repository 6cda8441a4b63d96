SELECT origin.borough AS pickup_borough, destination.borough AS dropoff_borough, count(*) AS trips,
    100 * count(*) / sum(count(*)) OVER (PARTITION BY origin.borough) AS origin_pct,
    sum(total_amount::DECIMAL(18, 2))::DOUBLE AS revenue, avg(trip_distance) AS average_distance,
    avg(epoch(dropoff_utc - pickup_utc) / 60) AS average_minutes
FROM valid_trips
JOIN zone_boroughs origin ON origin.location_id = pu_location_id
JOIN zone_boroughs destination ON destination.location_id = do_location_id
GROUP BY origin.borough, destination.borough
