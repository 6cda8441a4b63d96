WITH cells AS (
    SELECT *, column_name NOT SIMILAR TO '.*(time|flag|file)' AS is_number,
        if(is_number, cell, NULL)::DOUBLE AS number
    FROM (SELECT COLUMNS(*)::VARCHAR FROM taxi_trips)
    UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(*)))
)
SELECT column_name, count(*) AS total_rows, count(*) - count(cell) AS null_rows,
    count(DISTINCT cell) AS distinct_values, min(number) AS min_value, max(number) AS max_value,
    if(is_number, count(*) FILTER (number < 0), NULL) AS negative_rows,
    if(is_number, count(*) FILTER (number = 0), NULL) AS zero_rows
FROM cells
GROUP BY column_name, is_number
