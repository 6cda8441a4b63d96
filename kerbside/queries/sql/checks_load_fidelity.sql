WITH sides AS (
    SELECT *, -1 AS side FROM landed_trips
    UNION ALL
    SELECT * REPLACE (string_split(source_file, '/')[-1] AS source_file), 1 FROM taxi_trips
), files AS (
    SELECT source_file, max(side) = 1 AS loaded FROM sides GROUP BY source_file HAVING min(side) < 0
), compared AS (
    SELECT side, COLUMNS(* EXCLUDE (side, cbd_congestion_fee, ingestion_time, source_file)) IS NULL
    FROM sides
    WHERE source_file IN (SELECT source_file FROM files WHERE loaded)
), measured(check_name, failed_rows, total_rows, threshold_pct) AS (
    SELECT 'every_landed_file_is_loaded', count(*) FILTER (NOT loaded), count(*), 0 FROM files
    UNION ALL
    SELECT 'row_count_matches_source', abs(sum(side)), count(*) FILTER (side < 0), 0 FROM compared
    UNION ALL
    SELECT 'no_nulls_added_' || name, greatest(sum(side) FILTER (missing), 0),
        count(*) FILTER (side < 0), 0
    FROM compared UNPIVOT (missing FOR name IN (COLUMNS(* EXCLUDE side)))
    GROUP BY name
)
SELECT check_name, failed_rows::BIGINT AS failed_rows, total_rows::BIGINT AS total_rows,
    (2000000 * failed_rows + total_rows) // nullif(2 * total_rows, 0) / 1e4 AS failed_pct,
    threshold_pct::DOUBLE AS threshold_pct,
    CASE WHEN failed_rows = 0 THEN 'PASS'
        WHEN 100 * failed_rows <= threshold_pct * total_rows THEN 'WARN' ELSE 'FAIL' END AS status
FROM measured
