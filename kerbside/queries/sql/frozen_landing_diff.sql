SELECT delivery_id, file_name, sha256(csv_text) AS content_sha256,
    first(delivery_id) OVER arrival AS frozen_delivery_id,
    CASE WHEN row_number() OVER arrival = 1 THEN 'new'
        WHEN csv_text = first(csv_text) OVER arrival THEN 'unchanged' ELSE 'changed' END AS state
FROM weather_files
WINDOW arrival AS (PARTITION BY file_name ORDER BY landed_at, delivery_id)
