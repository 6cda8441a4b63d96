SELECT date_text, observed_at AS weather_hour, temperature_2m, apparent_temperature,
    precipitation_probability, rain, weather_code, condition AS weather_description, cloud_cover,
    visibility, wind_speed_10m, wind_gusts_10m, month_text, ingestion_timestamp, source_file_month,
    CASE WHEN measures = 0 THEN 'FAIL'
        WHEN measures = 9 AND temperature_2m BETWEEN -30 AND 50
            AND precipitation_probability BETWEEN 0 AND 100 AND cloud_cover BETWEEN 0 AND 100
            AND rain >= 0 AND visibility >= 0 AND wind_speed_10m BETWEEN 0 AND wind_gusts_10m
            AND condition <> 'Unknown' AND trim(source_file_month, ' ') <> '' THEN 'PASS'
        ELSE 'WARN' END AS dq_status
FROM (
    SELECT *, list_count([temperature_2m, apparent_temperature, precipitation_probability, rain,
        weather_code, cloud_cover, visibility, wind_speed_10m, wind_gusts_10m]) AS measures
    FROM station_texts
)
