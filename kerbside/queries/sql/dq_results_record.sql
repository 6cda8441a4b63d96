SELECT * FROM dq_results ANTI JOIN dq_new_results USING (run_id, layer)
UNION ALL
SELECT * FROM dq_new_results
