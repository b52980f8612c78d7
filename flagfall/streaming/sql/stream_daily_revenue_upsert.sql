SELECT
    pickup_date, taxi_type,
    count(*) AS trips,
    sum(finite_total) AS revenue,
    max(pickup_datetime) AS last_pickup
FROM $valid_trips
GROUP BY ALL
