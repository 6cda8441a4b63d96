WITH covered AS (
    SELECT last_day(local_date) AS month_end, count(DISTINCT local_date) AS days
    FROM station_texts
    GROUP BY month_end
    HAVING days >= 2
), findings AS (
    SELECT row_number() OVER (PARTITION BY observed_at) = 1 AS one_row_per_hour,
        temperature_2m IS NOT NULL AS temperature_parsed,
        rain IS NOT NULL AS rain_parsed,
        wind_speed_10m IS NOT NULL AS wind_speed_parsed,
        visibility IS NOT NULL AS visibility_parsed,
        weather_code IS NOT NULL AS weather_code_parsed,
        weather_code IN (SELECT code FROM code_labels WHERE code_set = 'weather_code')
            AS description_known_for_code,
        last_day(local_date) IN (SELECT month_end FROM covered) AS hour_within_covered_months
    FROM station_texts
), measured AS (
    SELECT check_name, count(*) FILTER (NOT holds) AS failed_rows, count(*) AS total_rows,
        if(check_name = 'weather_code_parsed', 5, 0) AS threshold_pct
    FROM findings UNPIVOT INCLUDE NULLS (holds FOR check_name IN (COLUMNS(*)))
    GROUP BY check_name
    UNION ALL
    SELECT 'all_expected_days_present', ifnull(sum(day(month_end) - days), 0), 1, 0 FROM covered
)
SELECT check_name, failed_rows::BIGINT AS failed_rows, total_rows::BIGINT AS total_rows,
    (2000000 * failed_rows + total_rows) // nullif(2 * total_rows, 0) / 1e4 AS failed_pct,
    threshold_pct::DOUBLE AS threshold_pct,
    CASE WHEN failed_rows = 0 THEN 'PASS'
        WHEN 100 * failed_rows <= threshold_pct * total_rows THEN 'WARN' ELSE 'FAIL' END AS status
FROM measured
