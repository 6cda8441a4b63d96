SELECT run_id, layer, table_name, check_name, failed_rows, total_rows, failed_pct,
    result.threshold_pct, status, blocking, denominator_scope, silver_action, rule_description,
    CASE WHEN status <> 'FAIL' THEN status
        WHEN blocking THEN 'BLOCKING FAIL' ELSE 'fail (recorded, not blocking)' END AS severity,
    rank() OVER (
        ORDER BY status <> 'FAIL', severity <> 'BLOCKING FAIL', failed_pct DESC NULLS LAST
    )::INT AS priority
FROM latest_results result LEFT JOIN dq_rules USING (layer, table_name, check_name)
WHERE status <> 'PASS'
