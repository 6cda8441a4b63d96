WITH hours AS (
    SELECT borough, location_id, date_trunc('hour', lpep_pickup_datetime) AS hour_start,
        count(*) AS trips, sum(greatest(passenger_count, 1))::BIGINT AS passengers
    FROM valid_trips JOIN zone_boroughs ON location_id = pu_location_id
    GROUP BY ALL
)
SELECT borough,
    row_number() OVER (PARTITION BY borough ORDER BY trips DESC, hour_start, location_id)::INT
        AS peak_rank,
    * EXCLUDE borough
FROM hours
QUALIFY peak_rank <= 10
