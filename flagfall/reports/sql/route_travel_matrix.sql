SELECT
    pickup_location_id, dropoff_location_id,
    origin.Zone AS pickup_zone,
    destination.Zone AS dropoff_zone,
    count(*) AS trips,
    avg(fare_amount) FILTER (isfinite(fare_amount)) AS avg_fare,
    quantile_cont(trip_duration_minutes, 0.5) AS median_minutes,
    quantile_cont(trip_duration_minutes, 0.9) AS p90_minutes
FROM $valid_trips
LEFT JOIN taxi_zone_lookup AS origin ON origin.LocationID = pickup_location_id
LEFT JOIN taxi_zone_lookup AS destination ON destination.LocationID = dropoff_location_id
WHERE pickup_location_id IS NOT NULL AND dropoff_location_id IS NOT NULL
GROUP BY ALL
