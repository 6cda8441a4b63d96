WITH findings AS (
    SELECT temperature_2m BETWEEN -30 AND 50 AS temperature_plausible,
        precipitation_probability BETWEEN 0 AND 100 AS precip_probability_0_to_100,
        cloud_cover BETWEEN 0 AND 100 AS cloud_cover_0_to_100,
        rain >= 0 AS rain_not_negative,
        visibility >= 0 AS visibility_not_negative,
        wind_speed_10m >= 0 AS wind_speed_not_negative,
        wind_gusts_10m >= wind_speed_10m AS gusts_at_least_wind_speed,
        weather_code IN (SELECT code FROM code_labels WHERE code_set = 'weather_code')
            AS weather_code_in_domain,
        nullif(trim(month_text, ' '), '') IN (
            strftime(local_time, '%Y-%m'), strftime(local_time, '%m'), strftime(local_time, '%-m')
        ) AS month_agrees_with_date,
        local_time IS NULL OR count(DISTINCT local_time::DATE)
            OVER (PARTITION BY date_trunc('month', local_time)) >= 2 AS hour_within_covered_months,
        NOT regexp_matches(source_file_month, '(?s)\{.*\}') AS source_file_is_not_placeholder
    FROM station_rows
), measured AS (
    SELECT check_name, count(*) FILTER (NOT holds) AS failed_rows, count(*) AS total_rows,
        CASE check_name WHEN 'hour_within_covered_months' THEN 0
            WHEN 'source_file_is_not_placeholder' THEN 100 ELSE 5 END AS threshold_pct
    FROM findings UNPIVOT INCLUDE NULLS (holds FOR check_name IN (COLUMNS(*)))
    GROUP BY check_name
)
SELECT check_name, failed_rows::BIGINT AS failed_rows, total_rows::BIGINT AS total_rows,
    (2000000 * failed_rows + total_rows) // nullif(2 * total_rows, 0) / 1e4 AS failed_pct,
    threshold_pct::DOUBLE AS threshold_pct,
    CASE WHEN failed_rows = 0 THEN 'PASS'
        WHEN 100 * failed_rows <= threshold_pct * total_rows THEN 'WARN' ELSE 'FAIL' END AS status
FROM measured
