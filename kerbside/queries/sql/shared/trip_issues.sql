-- Bronze trips with the issues of their raw values.
SELECT *,
    list_filter([
        CASE WHEN lpep_pickup_datetime IS NULL OR lpep_dropoff_datetime IS NULL
            THEN 'FAIL:null_time' END,
        CASE WHEN lpep_pickup_datetime > lpep_dropoff_datetime THEN 'FAIL:reversed' END,
        CASE WHEN year(lpep_pickup_datetime) NOT BETWEEN 2009 AND 2026 THEN 'FAIL:era' END,
        CASE WHEN pickup_zone IS NULL THEN 'FAIL:pickup_zone' END,
        CASE WHEN dropoff_zone IS NULL THEN 'FAIL:dropoff_zone' END,
        CASE WHEN source_file IS NULL THEN 'FAIL:lineage' END
    ], lambda issue: issue IS NOT NULL) AS failures,
    list_where(
        ['zero_duration', 'negative_fare', 'negative_total', 'negative_tip', 'negative_distance',
            'zero_distance', 'passengers', 'ratecode', 'payment', 'trip_type', 'vendor',
            'cash_tip', 'flag', 'instant_fare'].list_transform(lambda code: 'WARN:' || code),
        [lpep_pickup_datetime = lpep_dropoff_datetime, fare_amount < 0, total_amount < 0,
            tip_amount < 0, trip_distance < 0, trip_distance = 0,
            coalesce(passenger_count, 0) < 1,
            coalesce(ratecode_id, 0) NOT IN (1, 2, 3, 4, 5, 6, 99),
            coalesce(payment_type, -1) NOT BETWEEN 0 AND 6,
            coalesce(trip_type, 0) NOT IN (1, 2),
            coalesce(vendor_id, 0) NOT IN (1, 2, 6),
            payment_type = 2 AND tip_amount > 0,
            store_and_fwd_flag NOT IN ('Y', 'N'),
            fare_amount > 100 AND trip_distance = 0
                AND epoch(lpep_dropoff_datetime - lpep_pickup_datetime) < 60
        ].list_transform(lambda found: coalesce(found, false))
    ) AS warnings
FROM judged_trips
