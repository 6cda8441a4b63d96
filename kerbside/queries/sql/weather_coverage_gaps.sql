SELECT hour_utc, 'no_weather' AS problem, count(*) AS trips
FROM valid_trips ANTI JOIN station_hours USING (hour_utc)
GROUP BY hour_utc
UNION ALL
SELECT hour_utc, 'no_trips', 0 FROM station_hours ANTI JOIN valid_trips USING (hour_utc)
