SELECT vendor_id, strftime(lpep_pickup_datetime, '%Y-%m') AS pickup_month, count(*) AS trips,
    count(*) FILTER (base_adds_up) AS base_identity_rows,
    count(*) FILTER (all_adds_up) AS full_identity_rows,
    count(*) FILTER (filled = 6) AS dispatch_full_rows,
    count(*) FILTER (filled = 0) AS dispatch_empty_rows,
    count(*) FILTER (filled BETWEEN 1 AND 5) AS dispatch_mixed_rows
FROM (
    SELECT *, list_count([passenger_count, ratecode_id, payment_type, trip_type,
        length(store_and_fwd_flag), congestion_surcharge]) AS filled
    FROM charged_trips
)
GROUP BY ALL
