SELECT pickup_date, pu_location_id AS location_id, vendor_id, count(*) AS trip_count,
    sum(greatest(passenger_count, 1))::BIGINT AS passenger_count,
    sum(fare_amount::DECIMAL(18, 2))::DOUBLE AS total_fare,
    sum(trip_distance::DECIMAL(18, 2))::DOUBLE AS total_distance, avg(fare_amount) AS average_fare
FROM valid_trips
GROUP BY ALL
