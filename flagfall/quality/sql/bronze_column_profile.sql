WITH cells AS (
    SELECT taxi_type, year, month, column_name, whole, whole::DOUBLE AS value
    FROM standardized_trips
    UNPIVOT INCLUDE NULLS (whole FOR column_name IN (
        vendor_id, passenger_count, rate_code_id, payment_type, pickup_location_id,
        dropoff_location_id, trip_type
    ))
    UNION ALL
    SELECT taxi_type, year, month, column_name, NULL, value
    FROM standardized_trips
    UNPIVOT INCLUDE NULLS (value FOR column_name IN (
        trip_distance, fare_amount, extra, tip_amount, total_amount
    ))
)
SELECT
    taxi_type, year, month, column_name,
    count(*) AS row_count,
    count(*) FILTER (value IS NULL) AS null_rows,
    count(*) FILTER (NOT isfinite(value)) AS non_finite_rows,
    count(DISTINCT (whole, value)) FILTER (isfinite(value)) AS distinct_values,
    min(value) FILTER (isfinite(value)) AS min_value,
    max(value) FILTER (isfinite(value)) AS max_value
FROM cells
GROUP BY ALL
