SELECT strftime(hour_utc, '%Y%m%d%H') AS weather_key, hour_utc::DATE AS weather_date,
    hour_utc AS weather_timestamp,
    max(temperature_2m) OVER (PARTITION BY weather_date) AS temp_max_c,
    min(temperature_2m) OVER (PARTITION BY weather_date) AS temp_min_c,
    temperature_2m AS temp_avg_c, apparent_temperature AS feels_like_avg_c,
    rain AS precipitation_mm, (rain > 0)::INT AS rain_hours, wind_speed_10m AS wind_speed,
    wind_gusts_10m AS wind_gust, weather_code, condition AS weather_condition
FROM station_hours
