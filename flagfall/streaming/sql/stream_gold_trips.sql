SELECT
    trip_id,
    CASE WHEN year(pickup_datetime) BETWEEN 2010 AND 2030
        THEN 1001 + (CAST(pickup_datetime AS DATE) - DATE '2010-01-01') END AS pickup_date_id,
    2001 + hour(pickup_datetime) AS pickup_time_id,
    origin.Borough AS pickup_borough,
    destination.Borough AS dropoff_borough,
    fare_amount_bin, tip_amount_bin
FROM $binned_trips
LEFT JOIN taxi_zone_lookup AS origin ON origin.LocationID = pickup_location_id
LEFT JOIN taxi_zone_lookup AS destination ON destination.LocationID = dropoff_location_id
