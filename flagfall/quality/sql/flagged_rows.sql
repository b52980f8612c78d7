-- Bronze rows with the validity rules that they break.
SELECT
    *,
    passenger_count IS NULL OR passenger_count <= 0 AS bad_passengers,
    fare_amount IS NULL OR isnan(fare_amount) OR fare_amount <= 0 AS bad_fare,
    trip_distance IS NULL OR isnan(trip_distance) OR trip_distance <= 0 AS bad_distance,
    coalesce(dropoff_datetime <= pickup_datetime, true) AS bad_interval
FROM standardized_trips
