WITH newest_first AS (
    SELECT * FROM dq_results
    QUALIFY bool_and(status = 'FAIL')
        OVER (PARTITION BY layer, table_name, check_name ORDER BY run_ts DESC, run_id DESC)
)
SELECT layer, table_name, check_name, last(run_id ORDER BY run_ts, run_id) AS run_id,
    max(run_ts) AS run_ts, last(failed_pct ORDER BY run_ts, run_id) AS failed_pct,
    count(*) AS consecutive_failures, min(run_ts) AS failing_since
FROM newest_first
GROUP BY layer, table_name, check_name
