WITH ends AS (
    FROM $trip_ends WHERE location_id IS NOT NULL
), counts AS (
    SELECT
        location_id, hour,
        count(*) FILTER (direction = 'from') AS pickups,
        count(*) FILTER (direction = 'to') AS dropoffs
    FROM (SELECT location_id, unnest(range(24)) AS hour FROM (SELECT DISTINCT location_id FROM ends))
    LEFT JOIN ends USING (location_id, hour)
    GROUP BY ALL
)
SELECT
    *,
    dropoffs - pickups AS net_inflow,
    sum(dropoffs - pickups) OVER (PARTITION BY location_id ORDER BY hour)::BIGINT AS running_inflow
FROM counts
