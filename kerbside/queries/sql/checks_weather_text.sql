WITH cells AS (
    SELECT column_name, count(*) AS total_rows, count(nullif(trim(cell, ' '), '')) AS filled
    FROM (SELECT COLUMNS(*)::VARCHAR FROM weather_hourly)
    UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(*)))
    GROUP BY column_name
), readable AS (
    SELECT count(observed_at) AS date_text, count(COLUMNS(* EXCLUDE (
        date_text, month_text, ingestion_timestamp, source_file_month, observed_at, local_time
    )))
    FROM station_rows
), counted(column_name, check_name, failed_rows, total_rows) AS (
    SELECT column_name, 'not_null', total_rows - filled, total_rows FROM cells
    UNION ALL
    SELECT column_name, 'parses', filled - parsed, total_rows
    FROM readable UNPIVOT (parsed FOR column_name IN (COLUMNS(*))) JOIN cells USING (column_name)
), measured AS (
    SELECT *, if(column_name IN ('date_text', 'source_file_month'), 0, 5) AS threshold_pct
    FROM counted
)
SELECT column_name, check_name,
    failed_rows::BIGINT AS failed_rows, total_rows::BIGINT AS total_rows,
    (2000000 * failed_rows + total_rows) // nullif(2 * total_rows, 0) / 1e4 AS failed_pct,
    threshold_pct::DOUBLE AS threshold_pct,
    CASE WHEN failed_rows = 0 THEN 'PASS'
        WHEN 100 * failed_rows <= threshold_pct * total_rows THEN 'WARN' ELSE 'FAIL' END AS status
FROM measured
