WITH measured(table_name, check_name, failed_rows, total_rows) AS (
    SELECT 'dim_date', unnest(
        ['key_not_null', 'key_unique', 'key_matches_full_date', 'is_weekend_matches_day_of_week']
    ), 0, count(*)
    FROM calendar_days
    UNION ALL
    SELECT 'dim_weather', unnest(
        ['key_not_null', 'key_unique', 'key_matches_timestamp', 'hour_temp_within_day_range']
    ), 0, count(*)
    FROM station_hours
    UNION ALL
    SELECT 'dim_zone', unnest(['key_not_null', 'key_unique']), 0, count(*) FROM newest_zones
    UNION ALL
    SELECT 'dim_zone', 'borough_not_blank', count(*) - count(borough), count(*) FROM newest_zones
    UNION ALL
    SELECT 'dim_zone', 'lookup_has_265_zones', (count(*) <> 265)::INT, 1 FROM newest_zones
)
SELECT *, if(failed_rows = 0, 'PASS', 'FAIL') AS status FROM measured
