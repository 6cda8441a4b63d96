WITH used AS (
    SELECT unnest(['pickup', 'dropoff']) AS zone_role,
        unnest([pu_location_id, do_location_id]) AS location_id, total_amount
    FROM taxi_trips
), listed AS (
    SELECT unnest(['pickup', 'dropoff']) AS zone_role, location_id FROM newest_zones
)
SELECT zone_role, location_id, 'unmatched' AS problem, count(*) AS trips,
    sum(ifnull(total_amount, 0)::DECIMAL(18, 2))::DOUBLE AS revenue
FROM used ANTI JOIN listed USING (zone_role, location_id)
WHERE location_id IS NOT NULL
GROUP BY zone_role, location_id
UNION ALL
SELECT *, 'unused', 0, 0 FROM listed ANTI JOIN used USING (zone_role, location_id)
