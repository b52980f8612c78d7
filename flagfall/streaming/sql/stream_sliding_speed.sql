WITH windowed AS (
    SELECT
        *,
        time_bucket(INTERVAL 15 MINUTE, dropoff_datetime) - to_minutes(unnest([0, 15, 30, 45]))
            AS window_start
    FROM $plausible_trips
)
SELECT borough, window_start, count(*) AS trips, sum(trip_distance) / sum(hours) AS mph
FROM windowed
LEFT JOIN $dim_locations ON location_id = dropoff_location_id
GROUP BY ALL
