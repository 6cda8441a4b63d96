WITH numbered AS (
    SELECT *, count(*) FILTER (status <> 'FAIL')
        OVER (PARTITION BY layer, table_name, check_name ORDER BY run_ts, run_id) AS streak
    FROM dq_results
), measured AS (
    SELECT *, count(*) FILTER (status = 'FAIL')
        OVER (PARTITION BY layer, table_name, check_name, streak) AS streak_length
    FROM numbered
)
SELECT layer, table_name, check_name, count(*) AS runs,
    count(*) FILTER (status = 'FAIL') AS failures, count(*) FILTER (status = 'WARN') AS warnings,
    max(failed_pct) AS worst_pct, max(run_ts) FILTER (status = 'FAIL') AS last_failed_ts,
    max(streak_length) AS longest_streak,
    rank() OVER (PARTITION BY layer ORDER BY failures DESC)::INT AS failure_rank
FROM measured
GROUP BY layer, table_name, check_name
