SELECT count(*) AS row_count, min(observed_at) AS first_time, max(observed_at) AS last_time,
    round(min(temperature_2m)::DECIMAL(38, 10), 1)::DOUBLE AS min_temp,
    round(max(temperature_2m)::DECIMAL(38, 10), 1)::DOUBLE AS max_temp,
    round(max(rain)::DECIMAL(38, 10), 2)::DOUBLE AS max_rain,
    round(max(visibility)) AS max_visibility,
    round(max(wind_speed_10m)::DECIMAL(38, 10), 1)::DOUBLE AS max_wind,
    if(avg((temperature_2m > 45)::INT) > 0.05, 'fahrenheit', 'celsius') AS verdict,
    count(*) FILTER (temperature_2m > 45) AS hot_readings
FROM station_rows
