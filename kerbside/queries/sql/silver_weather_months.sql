SELECT strftime(observed_at, '%Y-%m') AS month, count(*) AS row_count,
    0::BIGINT AS repeated_date_texts, count(DISTINCT hour_utc) AS observed_hours,
    24 * day(last_day(min(observed_at))) AS expected_hours
FROM station_texts
GROUP BY month
