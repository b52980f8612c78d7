WITH trips AS (
    FROM $valid_trips
), waits AS (
    SELECT
        done.taxi_type,
        done.dropoff_location_id AS location_id,
        (epoch_us(following.pickup_datetime) - epoch_us(done.dropoff_datetime)) / 1e6 AS seconds
    FROM trips AS done
    ASOF LEFT JOIN trips AS following
        ON following.taxi_type = done.taxi_type
        AND following.pickup_location_id = done.dropoff_location_id
        AND following.pickup_datetime > done.dropoff_datetime
)
SELECT
    taxi_type, location_id,
    count(*) AS dropoffs,
    count(*) FILTER (seconds <= 3600) AS matched,
    avg(seconds) FILTER (seconds <= 3600) AS avg_wait_seconds
FROM waits
WHERE location_id IS NOT NULL
GROUP BY ALL
