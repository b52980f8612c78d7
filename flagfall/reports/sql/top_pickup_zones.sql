SELECT
    pickup_month, taxi_type,
    row_number() OVER (PARTITION BY pickup_month, taxi_type ORDER BY count(*) DESC, location_id)
        AS zone_rank,
    location_id, borough, zone,
    count(*) AS trips,
    count(*) / sum(count(*)) OVER (PARTITION BY pickup_month, taxi_type) AS share
FROM $valid_trips
JOIN $dim_locations ON location_id = pickup_location_id
GROUP BY pickup_month, taxi_type, location_id, borough, zone
QUALIFY zone_rank <= 10
