SELECT
    trip_id, pickup_datetime,
    count(*) AS bronze_rows,
    count(DISTINCT (taxi_type, year, month)) AS deliveries,
    (SELECT count(*) FROM $keyed_trips AS silver WHERE silver.trip_id = bronze.trip_id) AS silver_rows
FROM (
    SELECT
        *,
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
        ), '-')) AS trip_id
    FROM standardized_trips
    WHERE pickup_datetime >= '2023-12-29 18:00:00' AND pickup_datetime < '2024-01-02 06:00:00'
) AS bronze
GROUP BY trip_id, pickup_datetime
