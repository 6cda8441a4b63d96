SELECT dq_status,
    CASE dq_status WHEN 'PASS' THEN 'valid' WHEN 'WARN' THEN 'valid'
        WHEN 'FAIL' THEN 'quarantined' ELSE 'unclassified' END AS view_name,
    count(*) AS trips, (200000 * count(*) + all_rows) // (2 * all_rows) / 1e3 AS pct,
    sum(total_amount::DECIMAL(18, 2))::DOUBLE AS revenue
FROM (SELECT *, count(*) OVER () AS all_rows FROM archived_trips)
GROUP BY dq_status, all_rows
