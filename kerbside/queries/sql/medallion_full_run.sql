WITH silver AS (
    SELECT DISTINCT ON (
        vendor_id, lpep_pickup_datetime, lpep_dropoff_datetime, trip_distance, total_amount,
        if(pu_location_id BETWEEN 1 AND 265, pu_location_id, NULL),
        if(do_location_id BETWEEN 1 AND 265, do_location_id, NULL)
    ) coalesce(
        source_file IS NOT NULL
        AND pu_location_id BETWEEN 1 AND 265 AND do_location_id BETWEEN 1 AND 265
        AND year(lpep_pickup_datetime) BETWEEN 2009 AND 2026
        AND lpep_dropoff_datetime >= lpep_pickup_datetime, false
    ) AS usable
    FROM loaded_trips
    ORDER BY fare_amount DESC, ingestion_time DESC, COLUMNS(*) DESC
), days AS (
    SELECT unnest([lpep_pickup_datetime::DATE, lpep_dropoff_datetime::DATE]) AS day
    FROM loaded_trips
    WHERE lpep_pickup_datetime IS NOT NULL AND lpep_dropoff_datetime IS NOT NULL
    UNION ALL
    SELECT local_date FROM station_observations
)
SELECT 'bronze_trips' AS table_name, count(*) AS row_count FROM loaded_trips
UNION ALL SELECT 'silver_trips', count(*) FROM silver
UNION ALL SELECT 'fact_trips', count(*) FROM silver WHERE usable
UNION ALL SELECT 'quarantined_trips', count(*) FROM silver WHERE NOT usable
UNION ALL SELECT 'dim_zone', count(DISTINCT location_id) FROM taxi_zones
UNION ALL SELECT 'silver_weather', count(DISTINCT date_text) FROM station_observations
UNION ALL SELECT 'dim_weather', count(DISTINCT hour_utc) FROM station_observations
UNION ALL SELECT 'dim_date', coalesce(max(day) - min(day) + 1, 0) FROM days
