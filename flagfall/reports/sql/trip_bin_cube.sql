SELECT
    coalesce(binned.trip_duration_bin, 'all') AS trip_duration_bin,
    coalesce(binned.distance_bin, 'all') AS distance_bin,
    coalesce(binned.fare_amount_bin, 'all') AS fare_amount_bin,
    coalesce(binned.tip_amount_bin, 'all') AS tip_amount_bin,
    count(*) AS trips,
    sum(total_amount) FILTER (isfinite(total_amount)) AS revenue
FROM $binned_trips AS binned
GROUP BY CUBE (
    binned.trip_duration_bin, binned.distance_bin, binned.fare_amount_bin, binned.tip_amount_bin
)
HAVING count(*) > 0
