WITH hours AS (
    SELECT condition, count(pickup_date) AS demand,
        avg(count(pickup_date)) OVER (PARTITION BY dayofweek(local_time), hour(local_time)) AS norm
    FROM station_hours LEFT JOIN valid_trips USING (hour_utc)
    GROUP BY hour_utc, local_time, condition
)
SELECT condition AS weather_condition, count(*) AS hours, sum(demand)::BIGINT AS trips,
    sum(norm) AS expected_trips, sum(demand) / nullif(sum(norm), 0) AS lift
FROM hours
GROUP BY condition
