SELECT run_id, layer, run_ts, count(DISTINCT table_name) AS tables_checked,
    count(*) AS checks_run, count(*) FILTER (status = 'PASS') AS checks_passed,
    count(*) FILTER (status = 'WARN') AS checks_warned,
    count(*) FILTER (status = 'FAIL') AS checks_failed,
    CASE WHEN bool_or(blocks AND status = 'FAIL') THEN 'FAIL'
        WHEN checks_passed < checks_run THEN 'WARN' ELSE 'PASS' END AS overall_status,
    ifnull(list_position(['bronze', 'silver'], layer), 3) AS layer_order
FROM flagged_results SEMI JOIN latest_results USING (layer, run_ts)
GROUP BY run_id, layer, run_ts
