WITH days AS (
    SELECT pickup_location_id, pickup_date, count(*) AS trips FROM $valid_trips GROUP BY ALL
)
SELECT
    this.*,
    sum(earlier.trips) FILTER (this.pickup_date - earlier.pickup_date < 7) / 7 AS avg_7_days,
    sum(earlier.trips) / 28 AS avg_28_days
FROM days AS this
JOIN days AS earlier
    ON earlier.pickup_location_id = this.pickup_location_id
    AND this.pickup_date - earlier.pickup_date BETWEEN 0 AND 27
GROUP BY ALL
