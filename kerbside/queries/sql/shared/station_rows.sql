-- Every station row with its readable time and unrounded measures.
SELECT *, timezone('America/New_York', timezone('UTC', observed_at)) AS local_time
FROM (
    SELECT date_text, month_text, ingestion_timestamp, source_file_month,
        CASE WHEN regexp_full_match(
            date_text, ' *\d{4}-\d\d-\d\d[T ]([01]\d|2[0-3]):\d\d:\d\d(Z|[+-]\d\d:\d\d)? *'
        ) THEN timezone('UTC', try_cast(
            trim(date_text) || if(length(trim(date_text)) = 19, 'Z', '') AS TIMESTAMPTZ
        )) END AS observed_at,
        try_cast(regexp_extract(
            COLUMNS(* EXCLUDE (date_text, month_text, ingestion_timestamp, source_file_month)),
            '^ *([+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?) *$', 1
        ) AS DOUBLE)
    FROM weather_hourly
)
