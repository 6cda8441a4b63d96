SELECT run_id, layer, count(*) FILTER (status = 'FAIL' AND blocks) AS blocking_failures,
    count(*) FILTER (status = 'FAIL') AS total_failures,
    ifnull(string_agg(check_name, ', ' ORDER BY check_name) FILTER (status = 'FAIL' AND blocks),
        'none') AS blocking_names,
    CASE WHEN blocking_failures > 0 THEN 'will stop: blocking check failed'
        WHEN total_failures >= 5 THEN 'will stop: 5 or more failures'
        ELSE 'will continue' END AS verdict
FROM flagged_results
GROUP BY run_id, layer
