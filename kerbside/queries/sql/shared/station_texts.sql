-- The observation that stands for each time text.
SELECT DISTINCT ON (date_text) *
FROM station_observations
ORDER BY ingestion_timestamp DESC, temperature_2m DESC, apparent_temperature DESC, rain DESC,
    wind_speed_10m DESC, wind_gusts_10m DESC, weather_code DESC, precipitation_probability DESC,
    cloud_cover DESC, visibility DESC, month_text DESC, source_file_month DESC
