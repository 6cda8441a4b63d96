SELECT layer, run_id, table_name, status, run_ts, count(*) AS checks,
    100 * count(*) / sum(count(*)) OVER (PARTITION BY layer, run_id, table_name) AS pct,
    ifnull(list_position(['bronze', 'silver'], layer), 3) AS layer_order
FROM latest_results
GROUP BY layer, run_id, table_name, status, run_ts
