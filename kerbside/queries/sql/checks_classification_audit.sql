WITH described AS (
    SELECT *, list_count(qc_error_descriptions) AS entries,
        len(list_filter(qc_error_descriptions, lambda issue: issue ^@ 'FAIL:')) AS failures,
        len(list_filter(qc_error_descriptions, lambda issue: issue ^@ 'WARN:')) AS warnings,
        dq_status <> 'FAIL' AS released
    FROM archived_trips
), findings AS (
    SELECT dq_status IS NULL AS dq_status_populated,
        entries IS NULL AS qc_array_not_null,
        source_file IS NULL AS source_file_recorded,
        silver_at IS NULL AS silver_at_recorded,
        dq_status NOT IN ('PASS', 'WARN', 'FAIL') AS dq_status_in_domain,
        entries > failures + warnings AS qc_entries_carry_severity_prefix,
        dq_status = 'PASS' AND entries > 0 AS pass_rows_carry_no_issues,
        dq_status = 'FAIL' AND failures = 0 AS fail_rows_carry_a_fail_issue,
        dq_status = 'WARN' AND (entries = 0 OR failures > 0) AS warn_rows_carry_only_warn_issues,
        released AND lpep_dropoff_datetime - lpep_pickup_datetime IS NULL
            AS null_timestamps_are_quarantined,
        released AND lpep_pickup_datetime > lpep_dropoff_datetime AS reversed_trips_are_quarantined,
        released AND (pu_location_id BETWEEN 1 AND 265 AND do_location_id BETWEEN 1 AND 265)
            IS NOT TRUE AS unresolvable_zones_are_quarantined,
        released AND year(lpep_pickup_datetime) NOT BETWEEN 2009 AND 2026
            AS out_of_era_pickups_are_quarantined,
        released AND source_file IS NULL AS untraceable_rows_are_quarantined,
        row_number() OVER (PARTITION BY vendor_id, lpep_pickup_datetime, lpep_dropoff_datetime,
            pu_location_id, do_location_id, trip_distance, total_amount) > 1
            AS one_row_per_merge_key
    FROM described
)
SELECT check_name, count(*) FILTER (offends) AS failed_rows, count(*) AS total_rows,
    if(failed_rows = 0, 'PASS', 'FAIL') AS status
FROM findings UNPIVOT INCLUDE NULLS (offends FOR check_name IN (COLUMNS(*)))
GROUP BY check_name
