WITH zones AS (
    SELECT location_id, borough,
        (SELECT count(*) FROM valid_trips WHERE pu_location_id = location_id) AS pickups,
        (SELECT count(*) FROM valid_trips WHERE do_location_id = location_id) AS dropoffs
    FROM zone_boroughs
)
SELECT *, dropoffs - pickups AS net_inflow,
    (
        SELECT do_location_id FROM valid_trips WHERE pu_location_id = location_id
        GROUP BY do_location_id ORDER BY count(*) DESC, do_location_id LIMIT 1
    ) AS top_destination,
    rank() OVER (ORDER BY pickups + dropoffs DESC)::INT AS activity_rank
FROM zones
WHERE pickups + dropoffs > 0
