SELECT
    taxi_type, vendor_id, pickup_datetime, dropoff_datetime, pickup_location_id,
    dropoff_location_id, fare_amount
FROM $valid_trips
WHERE isfinite(fare_amount)
INTERSECT
SELECT
    taxi_type, vendor_id, pickup_datetime, dropoff_datetime, pickup_location_id,
    dropoff_location_id, -fare_amount
FROM standardized_trips
