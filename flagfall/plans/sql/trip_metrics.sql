SELECT
    trip_id, trip_duration_bin, distance_bin, fare_amount_bin, tip_amount_bin,
    round(tip_amount / fare_amount * 100) / 100 AS tip_percentage
FROM $binned_trips
