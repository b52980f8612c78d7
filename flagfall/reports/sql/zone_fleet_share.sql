SELECT
    location_id, borough, service_zone,
    count(*) FILTER (taxi_type = 'yellow') AS yellow_trips,
    count(*) FILTER (taxi_type = 'green') AS green_trips,
    count(*) FILTER (taxi_type NOT IN ('yellow', 'green')) AS other_trips,
    count(*) FILTER (taxi_type = 'green' AND trip_type = 1) AS green_hails,
    count(*) FILTER (taxi_type = 'green' AND trip_type = 2) AS green_dispatches,
    avg((taxi_type = 'green')::INT) AS green_share
FROM $dim_locations
LEFT JOIN $valid_trips ON location_id = pickup_location_id
GROUP BY ALL
