SELECT borough, (dayofweek(pickup_date) + 1)::INT AS day_of_week,
    hour(lpep_pickup_datetime)::INT AS pickup_hour, day_of_week IN (1, 7) AS is_weekend,
    count(*) AS trips, 100 * count(*) / sum(count(*)) OVER (PARTITION BY borough) AS pct,
    rank() OVER (PARTITION BY borough ORDER BY count(*) DESC)::INT AS demand_rank
FROM valid_trips JOIN zone_boroughs ON location_id = pu_location_id
GROUP BY borough, day_of_week, pickup_hour
