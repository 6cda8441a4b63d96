SELECT run_id, layer, max(run_ts) AS run_ts, count(DISTINCT table_name) AS tables_checked,
    count(*) AS checks_run, count(*) FILTER (status = 'PASS') AS checks_passed,
    count(*) FILTER (status = 'WARN') AS checks_warned,
    count(*) FILTER (status = 'FAIL') AS checks_failed,
    CASE WHEN bool_or(blocks AND status = 'FAIL') THEN 'FAIL'
        WHEN checks_passed < checks_run THEN 'WARN' ELSE 'PASS' END AS overall_status,
    rank() OVER (PARTITION BY layer ORDER BY max(run_ts) DESC) = 1 AS is_latest
FROM flagged_results
GROUP BY run_id, layer
