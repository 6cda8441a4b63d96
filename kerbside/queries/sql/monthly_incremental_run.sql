WITH monthly AS (
    SELECT *, coalesce(nullif(regexp_extract(source_file, '\d{4}-\d\d'), ''), 'none') AS month
    FROM judged_trips
), months AS (
    SELECT month AS file_month, count(*) AS rows_loaded FROM monthly GROUP BY month
), chosen_so_far AS (
    SELECT DISTINCT ON (file_month, silver_key) file_month, rows_loaded, usable, total_amount
    FROM months JOIN monthly ON month <= file_month
    ORDER BY preference
)
SELECT file_month, rows_loaded, count(*) AS silver_rows,
    count(*) - lag(count(*), 1, 0) OVER (ORDER BY file_month) AS new_keys,
    count(*) FILTER (usable) AS fact_rows,
    coalesce(sum(total_amount::DECIMAL(18, 2)) FILTER (usable), 0)::DOUBLE AS fact_revenue
FROM chosen_so_far
GROUP BY file_month, rows_loaded
