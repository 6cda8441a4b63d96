-- The observation that stands for each UTC hour.
SELECT DISTINCT ON (hour_utc) *
FROM station_observations
ORDER BY ingestion_timestamp DESC, observed_at DESC, temperature_2m DESC,
    apparent_temperature DESC, rain DESC, wind_speed_10m DESC, wind_gusts_10m DESC,
    weather_code DESC, precipitation_probability DESC
