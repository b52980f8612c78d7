WITH hours AS (
    FROM $stream_zone_hourly_demand
), lookbacks AS (
    SELECT *, hour_start - to_days(unnest([7, 14, 21, 28])) AS earlier_start
    FROM hours
    WHERE pickup_location_id IS NOT NULL AND trips >= 5
)
SELECT
    this.pickup_location_id, this.hour_start, this.trips,
    avg(coalesce(earlier.trips, 0)) AS baseline,
    this.trips - baseline AS excess
FROM lookbacks AS this
LEFT JOIN hours AS earlier
    ON earlier.pickup_location_id = this.pickup_location_id AND earlier.hour_start = earlier_start
WHERE earlier_start::DATE IN (SELECT hour_start::DATE FROM hours)
GROUP BY this.pickup_location_id, this.hour_start, this.trips
HAVING count(*) = 4 AND this.trips > 4 * baseline
