-- Silver rows, followed by the year and month of their file.
SELECT
    md5(array_to_string(list_transform(
        [
            CAST(vendor_id AS VARCHAR),
            CAST(pickup_datetime AS VARCHAR),
            CAST(dropoff_datetime AS VARCHAR),
            CAST(pickup_location_id AS VARCHAR),
            CAST(dropoff_location_id AS VARCHAR),
            CAST(TRY_CAST(round(total_amount * 100) AS BIGINT) AS VARCHAR)
        ],
        lambda part: coalesce(part, '_dbt_utils_surrogate_key_null_')
    ), '-')) AS trip_id,
    vendor_id, pickup_datetime, dropoff_datetime, pickup_location_id, dropoff_location_id,
    passenger_count, trip_distance, fare_amount, tip_amount, total_amount, taxi_type, trip_type,
    ifnull(rate_code_id, 99) AS rate_code_id,
    ifnull(payment_type, 0) AS payment_type,
    trip_duration_minutes, year, month
FROM $valid_trips
