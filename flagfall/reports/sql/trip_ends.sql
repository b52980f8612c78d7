-- Each trip twice: where and in which hour it starts, and where and in which hour it ends.
SELECT
    *,
    unnest(['from', 'to']) AS direction,
    unnest([pickup_location_id, dropoff_location_id]) AS location_id,
    unnest([hour(pickup_datetime), hour(dropoff_datetime)]) AS hour
FROM $valid_trips
