SELECT 'total_rows' AS metric, NULL AS item, count(*) AS row_count FROM taxi_zones
UNION ALL SELECT 'distinct_location_ids', NULL, count(DISTINCT location_id) FROM taxi_zones
UNION ALL SELECT 'null_rows', 'location_id', count(*) FROM taxi_zones WHERE location_id IS NULL
UNION ALL SELECT 'null_rows', 'borough', count(*) FROM taxi_zones WHERE borough IS NULL
UNION ALL SELECT 'null_rows', 'zone_name', count(*) FROM taxi_zones WHERE zone_name IS NULL
UNION ALL SELECT 'null_rows', 'service_zone', count(*) FROM taxi_zones WHERE service_zone IS NULL
UNION ALL
SELECT 'repeated_id', location_id::VARCHAR, count(*) FROM taxi_zones GROUP BY 2 HAVING count(*) > 1
UNION ALL SELECT 'borough', borough, count(*) FROM taxi_zones GROUP BY 2
UNION ALL SELECT 'service_zone', service_zone, count(*) FROM taxi_zones GROUP BY 2
UNION ALL (
    SELECT 'first_zone_names', zone_name, count(*) FROM taxi_zones
    GROUP BY 2 ORDER BY 2 NULLS FIRST LIMIT 20
)
