-- The borough of every possible zone id.
SELECT id AS location_id, coalesce(nullif(nullif(borough, ''), 'N/A'), 'Unknown') AS borough
FROM range(1, 266) ids(id) LEFT JOIN newest_zones ON id = location_id
