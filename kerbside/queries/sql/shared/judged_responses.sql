-- Each weather response with its verdict.
SELECT *,
    [temperature_2m, apparent_temperature, precipitation_probability, rain, weather_code,
        cloud_cover, visibility, wind_speed_10m, wind_gusts_10m] AS lists,
    CASE
        WHEN time_start IS NULL OR time_end IS NULL OR interval_seconds IS DISTINCT FROM 3600
            THEN 'bad_interval'
        WHEN list_count(lists) < 9 THEN 'missing_variable'
        WHEN len(list_filter(lists, lambda list: len(list) * 3600 <> time_end - time_start)) > 0
            THEN 'length_mismatch'
        WHEN time_start <> epoch(start_date) OR time_end <> epoch(end_date + 1)
            THEN 'incomplete_window'
        WHEN utc_offset_seconds IS DISTINCT FROM 0 THEN 'not_utc'
        ELSE 'ok'
    END AS verdict
FROM weather_responses
