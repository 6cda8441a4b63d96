WITH numbered AS (
    SELECT source_file, struct_update(trip, ingestion_time := NULL, source_file := NULL) AS content,
        row_number() OVER (
            PARTITION BY content ORDER BY ingestion_time NULLS FIRST, source_file NULLS FIRST
        ) = 1 AS is_first
    FROM taxi_trips trip
)
SELECT source_file, count(*) AS total_rows, count(*) - count(DISTINCT content) AS repeats_within,
    count(DISTINCT content) - count(*) FILTER (is_first) AS repeats_of_other_files,
    count(*) FILTER (is_first) AS new_rows
FROM numbered
GROUP BY source_file
