SELECT layer, table_name, check_name, threshold_pct,
    ifnull(nullif(regexp_extract(rationale, '^\[(structural|tolerated|provisional)\]', 1), ''),
        'untagged') AS basis,
    rule_description, rationale
FROM dq_rules
WHERE basis = 'provisional' OR threshold_pct <> 5
