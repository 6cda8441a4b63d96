WITH numbered AS (
    SELECT *,
        row_number() OVER (PARTITION BY layer, table_name, check_name ORDER BY run_ts, run_id) AS n
    FROM dq_results
), earlier AS (
    SELECT layer, table_name, check_name, n + 1 AS n, failed_rows AS prev_failed_rows,
        threshold_pct AS prev_threshold, status AS prev_status
    FROM numbered
)
SELECT run_id, layer, table_name, check_name, run_ts, failed_rows, threshold_pct, status,
    prev_failed_rows, prev_threshold, prev_status
FROM numbered JOIN earlier USING (layer, table_name, check_name, n)
WHERE NOT (failed_rows = prev_failed_rows AND threshold_pct = prev_threshold
    AND status = prev_status)
