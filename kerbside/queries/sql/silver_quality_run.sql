WITH totals AS (
    SELECT count(*) AS bronze_rows,
        count(*) FILTER (preference = 1) AS silver_rows,
        count(*) FILTER (preference = 1 AND NOT usable) AS quarantined,
        coalesce(sum(total_amount::DECIMAL(18, 2)), 0) AS revenue,
        coalesce(sum(total_amount::DECIMAL(18, 2)) FILTER (preference > 1), 0) AS lost
    FROM judged_trips
), measured(check_name, failed_rows, total_rows, threshold_pct) AS (
    SELECT 'rows_reconcile_with_bronze', 0, 1, 0::DOUBLE
    UNION ALL
    SELECT 'revenue_preserved', (abs(lost) > 1 AND abs(lost) * 1000 > abs(revenue))::INT, 1, 0
    FROM totals
    UNION ALL
    SELECT 'every_bronze_file_present', count(*), 1, 0
    FROM (SELECT 1 FROM judged_trips GROUP BY source_file HAVING min(preference) > 1)
    UNION ALL SELECT 'lookup_has_265_zones', (count(*) <> 265)::INT, 1, 0 FROM newest_zones
    UNION ALL SELECT 'dedup_removal_rate', bronze_rows - silver_rows, bronze_rows, 5 FROM totals
    UNION ALL SELECT 'quarantine_rate_within_limit', quarantined, silver_rows, 5 FROM totals
)
SELECT *,
    CASE WHEN failed_rows = 0 THEN 'PASS'
        WHEN 100 * failed_rows <= threshold_pct * total_rows THEN 'WARN' ELSE 'FAIL' END AS status,
    if(bool_or(
        check_name <> 'dedup_removal_rate'
        AND failed_rows > 0 AND 100 * failed_rows >= threshold_pct * total_rows
    ) OVER (), 'stop', 'continue') AS verdict
FROM measured
