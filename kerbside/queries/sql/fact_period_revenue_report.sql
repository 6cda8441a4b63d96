SELECT strftime(pickup_date, '%Y-%m') AS pickup_month, ifnull(label, 'Unknown') AS payment_label,
    count(*) AS trips,
    sum(ifnull(fare_amount, 0)::DECIMAL(18, 2))::DOUBLE AS fares,
    sum(if(payment_type = 2, 0, greatest(tip_amount, 0))::DECIMAL(18, 2))::DOUBLE AS tips,
    sum(greatest(tolls_amount, 0)::DECIMAL(18, 2))::DOUBLE AS tolls,
    sum(ifnull(total_amount, 0)::DECIMAL(18, 2))::DOUBLE AS revenue
FROM valid_trips
LEFT JOIN code_labels ON code_set = 'payment_type' AND code = ifnull(payment_type, 5)
GROUP BY ALL
