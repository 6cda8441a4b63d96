-- The station rows of March to May, rounded.
SELECT * REPLACE (
        round(temperature_2m::DECIMAL(38, 10), 2)::DOUBLE AS temperature_2m,
        round(apparent_temperature::DECIMAL(38, 10), 2)::DOUBLE AS apparent_temperature,
        round(precipitation_probability::DECIMAL(38, 10), 2)::DOUBLE AS precipitation_probability,
        round(rain::DECIMAL(38, 10), 2)::DOUBLE AS rain,
        try_cast(trunc(weather_code) AS INT) AS weather_code,
        round(cloud_cover::DECIMAL(38, 10), 2)::DOUBLE AS cloud_cover,
        round(visibility::DECIMAL(38, 10), 2)::DOUBLE AS visibility,
        round(wind_speed_10m::DECIMAL(38, 10), 2)::DOUBLE AS wind_speed_10m,
        round(wind_gusts_10m::DECIMAL(38, 10), 2)::DOUBLE AS wind_gusts_10m
    ),
    date_trunc('hour', observed_at) AS hour_utc,
    local_time::DATE AS local_date,
    coalesce((
        SELECT label FROM code_labels WHERE code_set = 'weather_code' AND code = trunc(weather_code)
    ), 'Unknown') AS condition
FROM station_rows
WHERE observed_at >= '2026-03-01' AND observed_at < '2026-06-01'
