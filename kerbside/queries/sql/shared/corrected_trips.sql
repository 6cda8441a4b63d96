-- Each trip's fare and tip after the landed trips are upserted into the loaded ones.
WITH sides AS (
    SELECT *, 'target' AS side FROM taxi_trips
    UNION ALL
    SELECT *, 'source' FROM landed_trips
), greatest_rows AS (
    SELECT DISTINCT ON (side, trip) side, fare_amount, tip_amount,
        struct_pack(vendor_id, lpep_pickup_datetime, lpep_dropoff_datetime, pu_location_id,
            do_location_id, trip_distance, total_amount) AS trip
    FROM sides
    ORDER BY fare_amount DESC, tip_amount DESC
)
SELECT unnest(trip),
    first(fare_amount ORDER BY side) AS fare_amount,
    first(tip_amount ORDER BY side) AS tip_amount,
    CASE WHEN max(side) = 'source' THEN 'inserted'
        WHEN min(side) = 'target' THEN 'untouched'
        WHEN count(DISTINCT (fare_amount, tip_amount)) = 1 THEN 'unchanged'
        ELSE 'updated' END AS action
FROM greatest_rows
GROUP BY trip
