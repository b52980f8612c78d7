WITH gaps AS (
    SELECT
        pickup_location_id, pickup_datetime,
        epoch_us(pickup_datetime) - lag(epoch_us(pickup_datetime)) OVER (
            PARTITION BY pickup_location_id ORDER BY pickup_datetime
        ) AS gap
    FROM $valid_trips
    WHERE pickup_location_id IS NOT NULL
), numbered AS (
    SELECT
        *,
        count(*) FILTER (gap > 15 * 60e6) OVER (
            PARTITION BY pickup_location_id ORDER BY pickup_datetime
        ) AS period
    FROM gaps
)
SELECT
    pickup_location_id,
    min(pickup_datetime) AS first_pickup,
    max(pickup_datetime) AS last_pickup,
    count(*) AS trips
FROM numbered
GROUP BY pickup_location_id, period
