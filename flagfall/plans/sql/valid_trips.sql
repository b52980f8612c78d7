-- The bronze rows that are trips, with the derived values that many statements need.
SELECT
    *,
    CAST(pickup_datetime AS DATE) AS pickup_date,
    CAST(date_trunc('month', pickup_datetime) AS DATE) AS pickup_month,
    CAST(pickup_datetime AS DATE) BETWEEN '2010-01-01' AND '2030-12-31' AS in_calendar,
    epoch_us(dropoff_datetime) - epoch_us(pickup_datetime) AS micros,
    CAST(date_sub('minute', pickup_datetime, dropoff_datetime) AS DOUBLE) AS trip_duration_minutes,
    CASE WHEN isfinite(total_amount) THEN total_amount END AS finite_total
FROM standardized_trips
WHERE passenger_count > 0
    AND fare_amount > 0 AND NOT isnan(fare_amount)
    AND trip_distance > 0 AND NOT isnan(trip_distance)
    AND dropoff_datetime > pickup_datetime
