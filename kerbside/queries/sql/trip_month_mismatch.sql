SELECT regexp_extract_all(source_file, '\d{4}-\d\d')[1] AS file_month,
    strftime(lpep_pickup_datetime, '%Y-%m') AS pickup_month,
    CASE WHEN file_month IS NULL OR pickup_month IS NULL THEN 'unknown'
        WHEN pickup_month = file_month THEN 'same'
        WHEN pickup_month < file_month THEN 'late' ELSE 'ahead' END AS relation,
    count(*) AS trips, count(DISTINCT source_file) AS files,
    100 * count(*) / sum(count(*)) OVER (PARTITION BY file_month) AS pct
FROM taxi_trips
GROUP BY file_month, pickup_month
