SELECT (dayofweek(full_date) + 1)::INT AS day_of_week, strftime(full_date, '%a') AS day_name,
    isodow(full_date) >= 6 AS is_weekend, count(*) AS days
FROM calendar_days
GROUP BY ALL
