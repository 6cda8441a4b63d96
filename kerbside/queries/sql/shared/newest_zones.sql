-- The newest row of each zone, trimmed.
SELECT DISTINCT ON (location_id)
    location_id, trim(z.borough, ' ') AS borough, trim(z.zone_name, ' ') AS zone_name,
    trim(z.service_zone, ' ') AS service_zone, source_file, ingestion_time
FROM taxi_zones z
WHERE location_id IS NOT NULL
ORDER BY ingestion_time DESC, z.borough DESC, z.zone_name DESC, z.service_zone DESC,
    source_file DESC
