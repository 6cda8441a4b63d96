WITH runs AS (
    SELECT layer, max(run_ts) AS started, list(check_name) AS produced,
        rank() OVER (PARTITION BY layer ORDER BY max(run_ts) DESC) = 1 AS is_latest
    FROM dq_results
    GROUP BY layer, run_id
)
SELECT layer, check_name, count(*) AS runs,
    count(*) FILTER (check_name NOT IN produced) AS runs_missing,
    max(started) FILTER (check_name IN produced) AS last_produced_ts,
    bool_or(is_latest AND check_name NOT IN produced) AS missing_in_latest
FROM runs JOIN (SELECT DISTINCT layer, check_name FROM dq_rules WHERE blocking) USING (layer)
GROUP BY layer, check_name
HAVING runs_missing > 0
