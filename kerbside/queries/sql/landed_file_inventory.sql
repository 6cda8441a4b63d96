WITH landed AS (
    SELECT * EXCLUDE ingestion_time FROM landed_trips
), loaded AS (
    SELECT * EXCLUDE ingestion_time REPLACE (string_split(source_file, '/')[-1] AS source_file)
    FROM taxi_trips
), parts(part, file_name) AS (
    SELECT 'landed', source_file FROM landed
    UNION ALL SELECT 'loaded', source_file FROM loaded
    UNION ALL SELECT 'only landed', source_file FROM (FROM landed EXCEPT ALL FROM loaded)
    UNION ALL SELECT 'only loaded', source_file FROM (FROM loaded EXCEPT ALL FROM landed)
)
SELECT file_name, count(*) FILTER (part = 'landed') AS landed_rows,
    count(*) FILTER (part = 'loaded') AS loaded_rows,
    count(*) FILTER (part = 'only landed') AS only_landed,
    count(*) FILTER (part = 'only loaded') AS only_loaded,
    CASE WHEN loaded_rows = 0 THEN 'unloaded'
        WHEN only_landed = 0 AND only_loaded = 0 THEN 'same' ELSE 'changed' END AS state
FROM parts
GROUP BY file_name
HAVING landed_rows > 0
