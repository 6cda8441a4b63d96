WITH states AS (
    SELECT 'old' AS state, * FROM taxi_trips
    UNION ALL
    SELECT 'new', * FROM taxi_trips AS loaded
    ANTI JOIN landed_trips ON split_part(loaded.source_file, '/', -1) = landed_trips.source_file
    UNION ALL
    SELECT 'new', * FROM landed_trips
), chosen AS (
    SELECT DISTINCT ON (state, trip) *,
        struct_pack(vendor_id, lpep_pickup_datetime, lpep_dropoff_datetime, pu_location_id,
            do_location_id, trip_distance, total_amount) AS trip
    FROM states
    WHERE pu_location_id BETWEEN 1 AND 265 AND do_location_id BETWEEN 1 AND 265
        AND year(lpep_pickup_datetime) BETWEEN 2009 AND 2026
        AND lpep_dropoff_datetime >= lpep_pickup_datetime
    ORDER BY fare_amount DESC, ingestion_time DESC, store_and_fwd_flag DESC, ratecode_id DESC,
        passenger_count DESC, extra DESC, mta_tax DESC, tip_amount DESC, tolls_amount DESC,
        improvement_surcharge DESC, payment_type DESC, trip_type DESC, congestion_surcharge DESC,
        cbd_congestion_fee DESC, source_file DESC
), paired AS (
    SELECT trip, bool_or(state = 'old') AS was_fact, bool_or(state = 'new') AS is_fact,
        max(fare_amount::DECIMAL(18, 2)) FILTER (state = 'old') AS old_fare,
        max(fare_amount::DECIMAL(18, 2)) FILTER (state = 'new') AS new_fare,
        max(total_amount::DECIMAL(18, 2)) AS total
    FROM chosen
    WHERE source_file IS NOT NULL
    GROUP BY trip
)
SELECT trip.lpep_pickup_datetime::DATE AS pickup_date,
    count(*) FILTER (was_fact) AS trips_before, count(*) FILTER (is_fact) AS trips_after,
    count(*) FILTER (NOT was_fact) AS added, count(*) FILTER (NOT is_fact) AS withdrawn,
    count(*) FILTER (was_fact AND is_fact AND old_fare IS DISTINCT FROM new_fare) AS repriced,
    coalesce(sum(old_fare), 0)::DOUBLE AS fares_before,
    coalesce(sum(new_fare), 0)::DOUBLE AS fares_after,
    coalesce(sum(total) FILTER (was_fact), 0)::DOUBLE AS revenue_before,
    coalesce(sum(total) FILTER (is_fact), 0)::DOUBLE AS revenue_after
FROM paired
GROUP BY pickup_date
