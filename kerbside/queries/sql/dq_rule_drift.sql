WITH ran AS (SELECT DISTINCT layer, table_name, check_name, threshold_pct FROM latest_results)
SELECT layer, table_name, check_name, ran.threshold_pct AS threshold_in_run,
    dq_rules.threshold_pct AS threshold_in_rules, 'THRESHOLD MISMATCH' AS drift
FROM ran JOIN dq_rules USING (layer, table_name, check_name)
WHERE threshold_in_run <> threshold_in_rules
UNION ALL
SELECT layer, table_name, check_name, threshold_pct, NULL, 'RAN BUT NOT DOCUMENTED'
FROM ran ANTI JOIN dq_rules USING (layer, table_name, check_name)
UNION ALL
SELECT layer, table_name, check_name, NULL, threshold_pct, 'DOCUMENTED BUT DID NOT RUN'
FROM dq_rules ANTI JOIN ran USING (layer, table_name, check_name)
