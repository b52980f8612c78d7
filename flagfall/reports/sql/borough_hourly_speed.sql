SELECT *, mph / max(mph) OVER (PARTITION BY borough) AS relative_speed
FROM (
    SELECT
        borough,
        hour(pickup_datetime) AS hour,
        count(*) AS trips,
        sum(trip_distance) / sum(hours) AS mph
    FROM $plausible_trips
    LEFT JOIN $dim_locations ON location_id = pickup_location_id
    GROUP BY ALL
)
