SELECT pickup_date AS reporting_date, location_id, borough, count(*) AS trip_count,
    sum(total_amount::DECIMAL(18, 2))::DOUBLE AS revenue,
    avg(trip_distance) AS average_trip_distance, avg(fare_amount) AS average_fare,
    rank() OVER (PARTITION BY pickup_date, borough ORDER BY count(*) DESC)::INT AS borough_ranking
FROM valid_trips JOIN zone_boroughs ON location_id = pu_location_id
GROUP BY pickup_date, location_id, borough
