-- Each grid point's hours, from the earliest valid response that holds them.
WITH hours AS (
    SELECT *, make_timestamp((time_start + 3600 * (i - 1)) * 1000000) AS hour
    FROM (SELECT *, generate_subscripts(rain, 1) AS i FROM judged_responses WHERE verdict = 'ok')
)
SELECT DISTINCT ON (latitude, longitude, hour) latitude, longitude,
    strftime(hour, '%Y-%m-%dT%H:%M:%SZ') AS date_text, strftime(hour, '%Y-%m') AS month_text,
    temperature_2m[i] AS temperature_2m, apparent_temperature[i] AS apparent_temperature,
    precipitation_probability[i] AS precipitation_probability, rain[i] AS rain,
    weather_code[i] AS weather_code, cloud_cover[i] AS cloud_cover, visibility[i] AS visibility,
    wind_speed_10m[i] AS wind_speed_10m, wind_gusts_10m[i] AS wind_gusts_10m, response_id
FROM hours
ORDER BY fetched_at, response_id
