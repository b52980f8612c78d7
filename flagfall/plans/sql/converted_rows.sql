-- The raw rows that have a slice, in the bronze columns, followed by their first infinite integer.
SELECT
    TRY_CAST(trunc(parsed_vendor_id) AS BIGINT) AS vendor_id,
    parsed_pickup_datetime AS pickup_datetime,
    parsed_dropoff_datetime AS dropoff_datetime,
    TRY_CAST(trunc(parsed_passenger_count) AS BIGINT) AS passenger_count,
    parsed_trip_distance AS trip_distance,
    TRY_CAST(trunc(parsed_rate_code_id) AS BIGINT) AS rate_code_id,
    TRY_CAST(trunc(parsed_payment_type) AS BIGINT) AS payment_type,
    parsed_fare_amount AS fare_amount,
    parsed_extra AS extra,
    parsed_tip_amount AS tip_amount,
    parsed_total_amount AS total_amount,
    TRY_CAST(trunc(parsed_pickup_location_id) AS BIGINT) AS pickup_location_id,
    TRY_CAST(trunc(parsed_dropoff_location_id) AS BIGINT) AS dropoff_location_id,
    TRY_CAST(trunc(parsed_trip_type) AS BIGINT) AS trip_type,
    slice.t AS taxi_type,
    CAST(slice.y AS BIGINT) AS year,
    CAST(slice.m AS BIGINT) AS month,
    infinite_column
FROM $parsed_rows
WHERE slice IS NOT NULL
