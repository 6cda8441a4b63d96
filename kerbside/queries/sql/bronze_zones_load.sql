SELECT * REPLACE (string_split(source_file, '/')[-1] AS source_file)
FROM taxi_zones
QUALIFY rank() OVER (PARTITION BY location_id ORDER BY ingestion_time NULLS FIRST) = 1
