SELECT lpep_pickup_datetime::DATE AS pickup_date, count(*) AS trips,
    min(source_file) AS example_file
FROM chosen_trips
WHERE pickup_date NOT BETWEEN (SELECT min(local_date) FROM station_observations)
    AND (SELECT max(local_date) FROM station_observations)
GROUP BY pickup_date
