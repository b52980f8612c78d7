SELECT
    location_id, direction, hour, zone,
    count(*) AS trips,
    avg(fare_amount) FILTER (isfinite(fare_amount)) AS avg_fare,
    avg(trip_duration_minutes) AS avg_minutes
FROM $trip_ends
JOIN $dim_locations USING (location_id)
WHERE service_zone = 'Airport'
GROUP BY ALL
