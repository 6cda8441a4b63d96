SELECT run_id, layer, table_name, check_name, run_ts, failed_pct, status,
    lag(failed_pct) OVER (PARTITION BY layer, table_name, check_name ORDER BY run_ts, run_id)
        AS previous_pct,
    round(failed_pct - previous_pct, 4) AS pct_change
FROM dq_results
