WITH loaded AS (
    SELECT string_split(source_file, '/')[-1] AS name, count(*) AS row_count,
        sum(total_amount::DECIMAL(18, 2))::DOUBLE AS revenue
    FROM taxi_trips GROUP BY name
), landed AS (
    SELECT source_file AS name, count(*) AS row_count,
        coalesce(sum(total_amount::DECIMAL(18, 2)), 0)::DOUBLE AS revenue
    FROM landed_trips GROUP BY name
)
SELECT name AS file_name,
    CASE WHEN landed.row_count IS NULL THEN 'kept'
        WHEN loaded.row_count IS NULL THEN 'added' ELSE 'replaced' END AS action,
    coalesce(loaded.row_count, 0) AS rows_before,
    coalesce(landed.row_count, loaded.row_count) AS rows_after,
    coalesce(loaded.revenue, 0) AS revenue_before,
    coalesce(landed.revenue, loaded.revenue, 0) AS revenue_after
FROM loaded FULL JOIN landed USING (name)
