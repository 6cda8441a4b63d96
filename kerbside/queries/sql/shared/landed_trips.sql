-- Landed rows under their bronze names, with their values as sent.
SELECT * EXCLUDE (file_path, landed_at) RENAME (
        vendorid AS vendor_id, ratecodeid AS ratecode_id,
        pulocationid AS pu_location_id, dolocationid AS do_location_id
    ),
    landed_at AS ingestion_time,
    split_part(file_path, '/', -1) AS source_file
FROM trip_landing
