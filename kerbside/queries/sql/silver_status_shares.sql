SELECT CASE WHEN NOT usable THEN 'FAIL' WHEN len(warnings) > 0 THEN 'WARN' ELSE 'PASS' END
        AS dq_status,
    if(usable, 'valid', 'quarantined') AS view_name,
    count(*) AS trips, (200000 * count(*) + all_rows) // (2 * all_rows) / 1e3 AS pct,
    sum(total_amount::DECIMAL(18, 2))::DOUBLE AS revenue
FROM (SELECT *, count(*) OVER () AS all_rows FROM trip_issues WHERE preference = 1)
GROUP BY dq_status, view_name, all_rows
