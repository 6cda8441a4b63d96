SELECT source_file, count(*) AS loaded_rows, min(lpep_pickup_datetime) AS first_pickup,
    max(lpep_pickup_datetime) AS last_pickup,
    sum(ifnull(total_amount, 0)::DECIMAL(18, 2))::DOUBLE AS revenue
FROM landed_trips
ANTI JOIN (SELECT string_split(source_file, '/')[-1] AS name FROM taxi_trips) ON name = source_file
GROUP BY source_file
