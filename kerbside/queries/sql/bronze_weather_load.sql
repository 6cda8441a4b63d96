WITH records AS (
    SELECT *, list_transform(string_split(line, ','), lambda cell: nullif(cell, '')) AS f
    FROM (
        SELECT delivery_id, file_name, landed_at, unnest(lines[2:]) AS line
        FROM delivery_lines
        WHERE bad_rows = 0
    )
), contents AS (
    SELECT *, {
        temperature_2m: f[2], apparent_temperature: f[3], precipitation_probability: f[4],
        rain: f[5], weather_code: f[6], cloud_cover: f[7], visibility: f[8],
        wind_speed_10m: f[9], wind_gusts_10m: f[10], month: f[11]
    } AS content
    FROM records
)
SELECT DISTINCT ON (f[12], f[13], f[1])
    f[12] AS latitude, f[13] AS longitude, f[1] AS date_text, content.* EXCLUDE (month),
    f[11] AS month_text, landed_at AS ingestion_timestamp, file_name AS source_file_month
FROM contents
ORDER BY landed_at, delivery_id, sha256(json_merge_patch('{}', to_json(content))::VARCHAR) DESC
