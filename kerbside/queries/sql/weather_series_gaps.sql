WITH records AS (
    SELECT string_split(unnest(lines[2:]), ',') AS f FROM delivery_lines
), hours AS (
    SELECT DISTINCT trim(f[12], ' ') AS latitude, trim(f[13], ' ') AS longitude,
        date_trunc('hour', timezone('UTC', try_cast(
            trim(f[1]) || if(length(trim(f[1])) = 19, 'Z', '') AS TIMESTAMPTZ
        ))) AS hour
    FROM records
    WHERE len(f) = 14 AND regexp_full_match(
        f[1], ' *\d{4}-\d\d-\d\d[T ]([01]\d|2[0-3]):\d\d:\d\d(Z|[+-]\d\d:\d\d)? *'
    )
), gaps AS (
    SELECT latitude, longitude, range(
        hour + INTERVAL 1 HOUR,
        lead(hour) OVER (PARTITION BY latitude, longitude ORDER BY hour),
        INTERVAL 1 HOUR
    ) AS missing
    FROM hours
)
SELECT latitude, longitude, missing[1] AS gap_start, missing[-1] AS gap_end,
    len(missing) AS missing_hours,
    len(list_filter(missing[24:], lambda start: hour(start) = 23)) AS missing_days
FROM gaps
WHERE len(missing) > 0
