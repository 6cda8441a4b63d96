SELECT count(*) AS row_count, count(*) AS span_days, 0::BIGINT AS missing_days,
    0::BIGINT AS repeated_days, count(*) FILTER (isodow(full_date) >= 6) AS weekend_days
FROM calendar_days
