WITH fates AS (
    SELECT source_file, ifnull(total_amount, 0)::DECIMAL(18, 2) AS amount,
        CASE WHEN preference > 1 THEN 'removed' WHEN usable THEN 'fact' ELSE 'held' END AS fate
    FROM judged_trips
)
SELECT source_file, count(*) AS bronze_rows, count(*) FILTER (fate = 'removed') AS removed_rows,
    count(*) FILTER (fate = 'held') AS quarantined_rows,
    count(*) FILTER (fate = 'fact') AS fact_rows, sum(amount)::DOUBLE AS bronze_revenue,
    sum(if(fate = 'removed', amount, 0))::DOUBLE AS removed_revenue,
    sum(if(fate = 'held', amount, 0))::DOUBLE AS quarantined_revenue,
    sum(if(fate = 'fact', amount, 0))::DOUBLE AS fact_revenue
FROM fates
GROUP BY source_file
