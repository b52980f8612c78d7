WITH months AS (
    SELECT pickup_location_id, pickup_month, count(*) AS trips
    FROM $valid_trips
    WHERE pickup_location_id IS NOT NULL
    GROUP BY ALL
)
SELECT
    this.*,
    coalesce(previous.trips, 0) AS previous_trips,
    (this.trips - previous.trips) / previous.trips AS growth,
    sum(this.trips) OVER (
        PARTITION BY this.pickup_location_id, year(this.pickup_month) ORDER BY this.pickup_month
    )::BIGINT AS year_to_date_trips
FROM months AS this
LEFT JOIN months AS previous
    ON previous.pickup_location_id = this.pickup_location_id
    AND previous.pickup_month + INTERVAL 1 MONTH = this.pickup_month
