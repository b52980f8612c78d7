-- Bronze after the raw tables are appended, each row marked as new or not and as a trip or not.
SELECT
    *,
    CAST(pickup_datetime AS DATE) AS pickup_date,
    coalesce(
        passenger_count > 0 AND fare_amount > 0 AND trip_distance > 0
            AND NOT isnan(fare_amount) AND NOT isnan(trip_distance)
            AND dropoff_datetime > pickup_datetime,
        false
    ) AS is_trip
FROM (
    SELECT *, false AS is_new FROM standardized_trips
    UNION ALL BY NAME
    SELECT *, true AS is_new FROM $standardize_trips
)
