WITH RECURSIVE keys AS (
    SELECT DISTINCT vendor_id, lpep_pickup_datetime, lpep_dropoff_datetime, pu_location_id,
        do_location_id, trip_distance, total_amount
    FROM taxi_trips
    WHERE lpep_pickup_datetime IS NOT NULL AND lpep_dropoff_datetime IS NOT NULL
), nodes AS MATERIALIZED (
    SELECT *, row_number() OVER (ORDER BY lpep_pickup_datetime, lpep_dropoff_datetime) AS node,
        dense_rank() OVER (
            ORDER BY vendor_id, pu_location_id, do_location_id, trip_distance, total_amount
        ) AS ride
    FROM keys
), links AS (
    SELECT a.node, b.node AS other
    FROM nodes a JOIN nodes b USING (ride)
    WHERE a.node <> b.node
        AND abs(epoch(a.lpep_pickup_datetime - b.lpep_pickup_datetime)) <= 60
        AND abs(epoch(a.lpep_dropoff_datetime - b.lpep_dropoff_datetime)) <= 60
), reached AS (
    SELECT * FROM links
    UNION
    SELECT reached.node, links.other FROM reached JOIN links ON links.node = reached.other
), chains AS (
    SELECT node, min(other) AS first_node, count(*) AS chain_size FROM reached GROUP BY node
)
SELECT own.* EXCLUDE (node, ride), head.lpep_pickup_datetime AS chain_pickup,
    head.lpep_dropoff_datetime AS chain_dropoff, chain_size
FROM chains JOIN nodes own ON own.node = chains.node JOIN nodes head ON head.node = first_node
