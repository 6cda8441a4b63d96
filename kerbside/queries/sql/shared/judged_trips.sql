-- Bronze trips with their silver key, the value by which versions compete, and their usability.
SELECT *,
    CASE WHEN pu_location_id BETWEEN 1 AND 265 THEN pu_location_id END AS pickup_zone,
    CASE WHEN do_location_id BETWEEN 1 AND 265 THEN do_location_id END AS dropoff_zone,
    (vendor_id, lpep_pickup_datetime, lpep_dropoff_datetime, pickup_zone, dropoff_zone,
        trip_distance, total_amount) AS silver_key,
    row_number() OVER (
        PARTITION BY silver_key
        ORDER BY fare_amount DESC, ingestion_time DESC, store_and_fwd_flag DESC, ratecode_id DESC,
            pu_location_id DESC, do_location_id DESC, passenger_count DESC, extra DESC,
            mta_tax DESC, tip_amount DESC, tolls_amount DESC, improvement_surcharge DESC,
            payment_type DESC, trip_type DESC, congestion_surcharge DESC, cbd_congestion_fee DESC,
            source_file DESC
    ) AS preference,
    coalesce(
        source_file IS NOT NULL AND pickup_zone IS NOT NULL AND dropoff_zone IS NOT NULL
        AND year(lpep_pickup_datetime) BETWEEN 2009 AND 2026
        AND lpep_dropoff_datetime >= lpep_pickup_datetime, false
    ) AS usable
FROM taxi_trips
