SELECT
    pickup_location_id,
    date_trunc('hour', pickup_datetime) AS hour_start,
    count(*) AS trips,
    TRY_CAST(sum(passenger_count) AS BIGINT) AS passengers
FROM $valid_trips
GROUP BY ALL
