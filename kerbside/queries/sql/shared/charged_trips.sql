-- Bronze trips with their wall-clock seconds and whether each set of charges gives the total.
SELECT *, epoch(lpep_dropoff_datetime - lpep_pickup_datetime) AS seconds,
    total_amount::DECIMAL(18, 2)
        - list_sum([0, fare_amount, extra, mta_tax, tip_amount, tolls_amount]::DECIMAL(18, 2)[])
        AS beyond_base,
    abs(beyond_base) <= 0.01 AS base_adds_up,
    abs(beyond_base - list_sum(
        [0, improvement_surcharge, congestion_surcharge, cbd_congestion_fee]::DECIMAL(18, 2)[]
    )) <= 0.01 AS all_adds_up
FROM taxi_trips
