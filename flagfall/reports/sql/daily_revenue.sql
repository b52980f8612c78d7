SELECT
    pickup_date, taxi_type,
    count(*) AS trips,
    TRY_CAST(sum(passenger_count) AS BIGINT) AS passengers,
    sum(trip_distance) FILTER (isfinite(trip_distance)) AS miles,
    sum(fare_amount) FILTER (isfinite(fare_amount)) AS fares,
    sum(tip_amount) FILTER (isfinite(tip_amount)) AS tips,
    sum(finite_total) AS revenue,
    avg(trip_duration_minutes) AS avg_minutes
FROM $valid_trips
GROUP BY ALL
