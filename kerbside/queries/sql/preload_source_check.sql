SELECT 'trips' AS source, file_path AS file_id, count(*) AS data_rows,
    count(*) FILTER (len(list_filter(
        [ratecodeid, passenger_count, payment_type, trip_type],
        lambda code: code <> floor(code) OR code NOT BETWEEN -2147483648 AND 2147483647
    )) > 0) AS bad_rows,
    if(bad_rows > 0, 'malformed', 'ok') AS verdict
FROM trip_landing
GROUP BY file_path
UNION ALL
SELECT 'weather', delivery_id::VARCHAR, data_rows, bad_rows,
    CASE WHEN data_rows = 0 THEN 'empty'
        WHEN lines[1] <> 'date,temperature_2m,apparent_temperature,precipitation_probability,rain,'
            || 'weather_code,cloud_cover,visibility,wind_speed_10m,wind_gusts_10m,month,'
            || 'latitude,longitude,source_series' THEN 'bad_header'
        WHEN bad_rows > 0 THEN 'malformed'
        ELSE 'ok' END
FROM delivery_lines
