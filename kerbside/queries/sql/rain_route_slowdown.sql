WITH timed AS (
    SELECT pu_location_id, do_location_id, rain > 0 AS wet,
        epoch(dropoff_utc) - epoch(pickup_utc) AS seconds
    FROM valid_trips LEFT JOIN station_hours USING (hour_utc)
)
SELECT pu_location_id, do_location_id,
    count(*) FILTER (wet) AS wet_trips, count(*) FILTER (NOT wet) AS dry_trips,
    median(seconds) FILTER (wet) / 60 AS wet_minutes,
    median(seconds) FILTER (NOT wet) / 60 AS dry_minutes,
    wet_minutes / nullif(dry_minutes, 0) AS slowdown
FROM timed
GROUP BY pu_location_id, do_location_id
