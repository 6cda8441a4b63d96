WITH RECURSIVE distances AS (
    SELECT pu_location_id AS location_id, round(trip_distance * 100)::HUGEINT AS x
    FROM taxi_trips
    WHERE pu_location_id BETWEEN 1 AND 265 AND trip_distance > 0
), states(location_id, passes, kept, mean, longest, fence) AS (
    SELECT location_id, 0, count(*), avg(x), max(x),
        (sum(x) + 4 * sqrt(count(*) * sum(x * x) - sum(x) * sum(x))) / count(*)
    FROM distances
    GROUP BY location_id
    UNION ALL
    SELECT location_id, passes + 1, count(*), avg(x), max(x),
        (sum(x) + 4 * sqrt(count(*) * sum(x * x) - sum(x) * sum(x))) / count(*)
    FROM states JOIN distances USING (location_id)
    WHERE longest > fence AND x <= fence
    GROUP BY location_id, passes
)
SELECT location_id, min(kept) AS kept_rows, max(kept) - min(kept) AS dropped_rows,
    max(passes) AS rounds, arg_min(mean, passes) / 100 AS raw_mean,
    arg_max(mean, passes) / 100 AS trimmed_mean, min(longest) / 100 AS max_kept,
    arg_max(fence, passes) / 100 AS fence
FROM states
GROUP BY location_id
