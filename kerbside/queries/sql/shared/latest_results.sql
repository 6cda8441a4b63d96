-- The results of each layer's latest runs.
SELECT * FROM dq_results QUALIFY run_ts = max(run_ts) OVER (PARTITION BY layer)
