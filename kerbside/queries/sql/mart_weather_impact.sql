WITH days AS (
    SELECT local_date, avg(temperature_2m) AS average_temperature,
        avg(precipitation_probability) AS precipitation_probability, sum(rain) AS rain
    FROM station_hours
    GROUP BY local_date
)
SELECT pickup_date AS weather_date, pu_location_id AS location_id, average_temperature,
    precipitation_probability, rain, avg(fare_amount) AS average_fare,
    avg(trip_distance) AS average_distance
FROM valid_trips LEFT JOIN days ON local_date = pickup_date
GROUP BY ALL
