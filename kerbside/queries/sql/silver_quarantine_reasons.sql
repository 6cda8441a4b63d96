SELECT reason, count(*) AS mentions, count(*) AS trips,
    count(*) FILTER (len(failures) = 1) AS sole_reason_trips
FROM (SELECT failures, unnest(failures) AS reason FROM trip_issues WHERE preference = 1)
GROUP BY reason
