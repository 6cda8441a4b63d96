WITH entries AS (
    SELECT row_number() OVER () AS trip, unnest(qc_error_descriptions) AS reason
    FROM archived_trips
    WHERE dq_status = 'FAIL'
), reasons AS (
    SELECT *, count(DISTINCT reason) OVER (PARTITION BY trip) = 1 AS alone
    FROM entries
    WHERE reason ^@ 'FAIL:'
)
SELECT reason, count(*) AS mentions, count(DISTINCT trip) AS trips,
    count(DISTINCT trip) FILTER (alone) AS sole_reason_trips
FROM reasons
GROUP BY reason
