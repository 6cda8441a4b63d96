SELECT ifnull(nullif(regexp_extract(rationale, '^\[(structural|tolerated|provisional)\]', 1), ''),
        'untagged') AS basis,
    count(*) AS basis_rules, (2000 * count(*) + all_rules) // (2 * all_rules) / 10 AS basis_pct
FROM (SELECT *, count(*) OVER () AS all_rules FROM dq_rules)
GROUP BY basis, all_rules
