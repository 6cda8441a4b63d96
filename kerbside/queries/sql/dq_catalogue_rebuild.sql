SELECT layer, table_name, check_name, check_category, threshold_pct, blocking, denominator_scope,
    ifnull(nullif(regexp_extract(rationale, '^\[(structural|tolerated|provisional)\]', 1), ''),
        'untagged') AS basis,
    count(*) OVER (PARTITION BY basis) AS basis_rules,
    (2000 * basis_rules + count(*) OVER ()) // (2 * count(*) OVER ()) / 10 AS basis_pct,
    ifnull(threshold_pct, 5) <> 5 AS non_default,
    CASE WHEN threshold_pct = 0 THEN true
        WHEN threshold_pct IN (5, 100) THEN NOT ifnull(blocking, false)
        ELSE false END AS follows_policy
FROM dq_rules
