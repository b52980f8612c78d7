WITH touched AS (
    SELECT
        *,
        unnest(range(date_trunc('hour', pickup_datetime), dropoff_datetime, INTERVAL 1 HOUR))
            AS hour_start
    FROM $valid_trips
    WHERE micros <= 24 * 3.6e9
)
SELECT
    taxi_type, hour_start,
    count(*) AS active_trips,
    sum(
        epoch_us(least(dropoff_datetime, hour_start + INTERVAL 1 HOUR))
        - epoch_us(greatest(pickup_datetime, hour_start))
    ) / 60e6 AS occupied_minutes
FROM touched
GROUP BY ALL
