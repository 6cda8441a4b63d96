WITH findings AS (
    SELECT location_id IS NOT NULL AS location_id_not_null,
        source_file IS NOT NULL AS source_file_recorded,
        location_id IS NULL OR row_number() OVER (PARTITION BY location_id) = 1
            AS location_id_unique,
        borough IS NOT NULL AS borough_not_null,
        zone_name IS NOT NULL AS zone_name_not_null,
        service_zone IS NOT NULL AS service_zone_not_null,
        ingestion_time IS NOT NULL AS ingestion_time_recorded,
        location_id BETWEEN 1 AND 265 AS location_id_in_range,
        borough IN (SELECT label FROM code_labels WHERE code_set = 'borough') AS borough_in_domain,
        service_zone IN (SELECT label FROM code_labels WHERE code_set = 'service_zone')
            AS service_zone_in_domain
    FROM taxi_zones
), sharing AS (
    SELECT 1 FROM taxi_zones
    WHERE ifnull(location_id, 0) NOT IN (264, 265)
    QUALIFY count(*) OVER (PARTITION BY zone_name) > 1
), measured AS (
    SELECT check_name, count(*) FILTER (NOT holds) AS failed_rows, count(*) AS total_rows,
        if(check_name IN ('location_id_not_null', 'source_file_recorded', 'location_id_unique'),
            0, 5) AS threshold_pct
    FROM findings UNPIVOT INCLUDE NULLS (holds FOR check_name IN (COLUMNS(*)))
    GROUP BY check_name
    UNION ALL SELECT 'table_not_empty', (count(*) = 0)::INT, 1, 0 FROM taxi_zones
    UNION ALL SELECT 'lookup_has_265_zones', (count(*) <> 265)::INT, 1, 0 FROM taxi_zones
    UNION ALL
    SELECT 'airport_zones_present', (NOT list_has_all(list(location_id), [1, 132, 138]))::INT, 1, 0
    FROM taxi_zones
    UNION ALL SELECT 'zone_names_shared_is_3', (count(*) <> 3)::INT, 1, 100 FROM sharing
)
SELECT check_name, failed_rows::BIGINT AS failed_rows, total_rows::BIGINT AS total_rows,
    (2000000 * failed_rows + total_rows) // nullif(2 * total_rows, 0) / 1e4 AS failed_pct,
    threshold_pct::DOUBLE AS threshold_pct,
    CASE WHEN failed_rows = 0 THEN 'PASS'
        WHEN 100 * failed_rows <= threshold_pct * total_rows THEN 'WARN' ELSE 'FAIL' END AS status
FROM measured
