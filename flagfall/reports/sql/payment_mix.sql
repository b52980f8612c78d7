SELECT
    pickup_month, payment_method,
    count(*) AS trips,
    count(*) / sum(count(*)) OVER (PARTITION BY pickup_month) AS trip_share,
    sum(finite_total) AS revenue
FROM $valid_trips
JOIN $dim_payments ON payment_id = ifnull(payment_type, 0)
GROUP BY pickup_month, payment_method
