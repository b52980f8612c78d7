SELECT
    taxi_type, rate_type,
    count(*) AS trips,
    avg(fare_amount) AS avg_fare,
    sum(fare_amount) / nullif(sum(trip_distance), 0) AS fare_per_mile,
    sum(fare_amount) / nullif(sum(trip_duration_minutes), 0) AS fare_per_minute
FROM $valid_trips
JOIN $dim_rate_types ON rate_id = ifnull(rate_code_id, 99)
WHERE isfinite(fare_amount) AND isfinite(trip_distance)
GROUP BY ALL
