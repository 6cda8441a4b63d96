SELECT pickup_date AS calendar_date, count(*) AS total_trips,
    sum(total_amount::DECIMAL(18, 2))::DOUBLE AS total_revenue, avg(fare_amount) AS average_fare,
    avg(trip_distance) AS average_distance,
    (SELECT avg(temperature_2m) FROM station_hours WHERE local_date = pickup_date)
        AS average_temperature,
    ifnull((
        SELECT condition FROM station_hours
        WHERE local_date = pickup_date AND weather_code IS NOT NULL
        GROUP BY weather_code, condition
        ORDER BY count(*) DESC, weather_code DESC
        LIMIT 1
    ), 'Unknown') AS weather_conditions
FROM valid_trips
GROUP BY pickup_date
