SELECT 1 AS attempt, count(*) FILTER (action = 'inserted') AS inserted,
    count(*) FILTER (action = 'updated') AS updated, 0::BIGINT AS deleted,
    count(*) FILTER (action IN ('unchanged', 'untouched')) AS copied
FROM corrected_trips
UNION ALL SELECT 2, 0, 0, 0, count(*) FROM corrected_trips
