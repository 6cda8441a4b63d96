SELECT latitude, longitude, count(*) AS responses,
    ifnull(sum(list_count(temperature_2m)), 0)::BIGINT AS readings,
    round(min(list_min(temperature_2m))::DECIMAL(38, 10), 1)::DOUBLE AS min_temp,
    round(max(list_max(temperature_2m))::DECIMAL(38, 10), 1)::DOUBLE AS max_temp,
    round(max(list_max(rain))::DECIMAL(38, 10), 2)::DOUBLE AS max_rain,
    round(max(list_max(visibility))) AS max_visibility,
    round(max(list_max(wind_speed_10m))::DECIMAL(38, 10), 1)::DOUBLE AS max_wind,
    if(max(list_max(temperature_2m)) > 45, 'fahrenheit', 'celsius') AS verdict
FROM weather_responses
GROUP BY latitude, longitude
