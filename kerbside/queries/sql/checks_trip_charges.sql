WITH findings AS (
    SELECT vendor_id,
        NOT base_adds_up AS total_equals_sum_of_charges_v1,
        NOT all_adds_up AS total_equals_sum_of_charges_v2,
        fare_amount > 10 AS vendor6_fare_stays_placeholder,
        fare_amount > 100 AND trip_distance = 0 AND seconds < 60 AS fare_plausible_for_duration,
        payment_type = 2 AND tip_amount > 0 AS no_tip_recorded_on_cash,
        fare_amount > 0 AND trip_distance = 0 AS fare_implies_some_distance,
        sign(seconds) * trip_distance::DECIMAL(18, 2) * 36 > abs(seconds)::BIGINT
            AS implied_speed_under_100mph
    FROM charged_trips
), measured AS (
    SELECT check_name, count(*) FILTER (offends) AS failed_rows, count(*) AS total_rows,
        if(check_name LIKE 'vendor6%', 0, 5) AS threshold_pct
    FROM findings UNPIVOT INCLUDE NULLS (offends FOR check_name IN (COLUMNS(* EXCLUDE vendor_id)))
    WHERE CASE WHEN check_name LIKE '%v1' THEN vendor_id = 1
        WHEN check_name LIKE '%v2' THEN vendor_id = 2
        WHEN check_name LIKE 'vendor6%' THEN vendor_id = 6 ELSE true END
    GROUP BY check_name
)
SELECT check_name, failed_rows::BIGINT AS failed_rows, total_rows::BIGINT AS total_rows,
    (2000000 * failed_rows + total_rows) // nullif(2 * total_rows, 0) / 1e4 AS failed_pct,
    threshold_pct::DOUBLE AS threshold_pct,
    CASE WHEN failed_rows = 0 THEN 'PASS'
        WHEN 100 * failed_rows <= threshold_pct * total_rows THEN 'WARN' ELSE 'FAIL' END AS status
FROM measured
