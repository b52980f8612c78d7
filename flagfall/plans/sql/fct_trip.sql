-- The dimension ids are computed here, where the job looks them up.
SELECT
    trip_id, vendor_id, taxi_type AS taxi_type_id, passenger_count, trip_distance,
    trip_duration_minutes, tip_amount, fare_amount, total_amount, payment_type AS payment_id,
    rate_code_id,
    CASE WHEN year(pickup_datetime) BETWEEN 2010 AND 2030
        THEN 1001 + (CAST(pickup_datetime AS DATE) - DATE '2010-01-01') END AS pickup_date_id,
    2001 + hour(pickup_datetime) AS pickup_time_id,
    CASE WHEN year(dropoff_datetime) BETWEEN 2010 AND 2030
        THEN 1001 + (CAST(dropoff_datetime AS DATE) - DATE '2010-01-01') END AS dropoff_date_id,
    2001 + hour(dropoff_datetime) AS dropoff_time_id,
    pickup_location_id, dropoff_location_id, CAST(pickup_datetime AS DATE) AS pickup_date
FROM $keyed_trips
