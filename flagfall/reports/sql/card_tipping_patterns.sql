SELECT
    distance_bin, time_of_day_category,
    count(*) AS trips,
    avg((tip_amount > 0)::INT) AS tipped_share,
    avg(tip_amount) AS avg_tip,
    sum(tip_amount) / sum(fare_amount) AS tip_ratio
FROM $binned_trips
JOIN $day_parts ON hour = hour(pickup_datetime)
WHERE payment_type = 1 AND isfinite(fare_amount) AND isfinite(tip_amount) AND tip_amount >= 0
GROUP BY ALL
