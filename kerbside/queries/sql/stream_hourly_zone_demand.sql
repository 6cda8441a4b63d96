SELECT date_trunc('hour', lpep_pickup_datetime) AS hour_start, pu_location_id AS location_id,
    count(*) AS trips, sum(ifnull(total_amount, 0)::DECIMAL(18, 2))::DOUBLE AS revenue
FROM (SELECT DISTINCT ON (silver_key) * FROM judged_trips WHERE usable)
GROUP BY ALL
