SELECT vendor_id, lpep_pickup_datetime, lpep_dropoff_datetime, store_and_fwd_flag,
    ifnull(ratecode_id, 99) AS ratecode_id,
    pickup_zone AS pu_location_id, dropoff_zone AS do_location_id,
    if(passenger_count > 1, passenger_count, 1) AS passenger_count,
    trip_distance, fare_amount,
    extra - least(extra, 0) AS extra,
    mta_tax - least(mta_tax, 0) AS mta_tax,
    if(payment_type = 2, 0, tip_amount - least(tip_amount, 0)) AS tip_amount,
    tolls_amount - least(tolls_amount, 0) AS tolls_amount,
    improvement_surcharge, total_amount,
    ifnull(payment_type, 5) AS payment_type, ifnull(trip_type, 1) AS trip_type,
    congestion_surcharge - least(congestion_surcharge, 0) AS congestion_surcharge,
    cbd_congestion_fee - least(cbd_congestion_fee, 0) AS cbd_congestion_fee,
    ingestion_time, source_file, NOT usable AS quarantined
FROM chosen_trips
