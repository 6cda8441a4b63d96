SELECT strftime(full_date, '%Y%m%d')::INT AS date_key, full_date, year(full_date)::INT AS year,
    quarter(full_date)::INT AS quarter, month(full_date)::INT AS month,
    strftime(full_date, '%b') AS month_name, (dayofweek(full_date) + 1)::INT AS day_of_week,
    strftime(full_date, '%a') AS day_name, isodow(full_date) >= 6 AS is_weekend
FROM calendar_days
