WITH facts AS (
    SELECT *, ifnull(payment_type, 5) AS payment, ifnull(ratecode_id, 99) AS rate,
        ifnull(trip_type, 1) AS kind,
        (SELECT map(list(code_set || code), list(label)) FROM code_labels) AS labels
    FROM valid_trips
)
SELECT
    md5(array_to_string(list_transform(
        [vendor_id::VARCHAR, lpep_pickup_datetime::VARCHAR, lpep_dropoff_datetime::VARCHAR,
            pu_location_id::VARCHAR, do_location_id::VARCHAR, trip_distance::VARCHAR,
            total_amount::VARCHAR],
        lambda part: ifnull(part, '<NULL>')
    ), '|')) AS trip_key,
    pickup_date, lpep_dropoff_datetime::DATE AS dropoff_date,
    if(hour_utc IN (SELECT hour_utc FROM station_hours), strftime(hour_utc, '%Y%m%d%H'), NULL)
        AS weather_key,
    pu_location_id AS pickup_location_id, do_location_id AS dropoff_location_id,
    lpep_pickup_datetime, lpep_dropoff_datetime,
    round(epoch(dropoff_utc - pickup_utc) / 60, 2) AS trip_duration_minutes, trip_distance,
    vendor_id, ifnull(labels['vendor' || vendor_id], 'Unknown') AS vendor_name,
    payment AS payment_type_id,
    ifnull(labels['payment_type' || payment], 'Unknown') AS payment_type,
    rate AS ratecode_id, ifnull(labels['ratecode' || rate], 'Unknown') AS ratecode_description,
    kind AS trip_type_id, ifnull(labels['trip_type' || kind], 'Unknown') AS trip_type_description,
    fare_amount, total_amount
FROM facts
