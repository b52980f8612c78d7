WITH trips AS (
    SELECT DISTINCT
        vendor_id, pickup_datetime, dropoff_datetime, pickup_location_id, dropoff_location_id,
        total_amount
    FROM $valid_trips
    WHERE pickup_location_id IS NOT NULL AND dropoff_location_id IS NOT NULL
), partnered AS (
    SELECT
        pickup_location_id,
        count(*) OVER (
            PARTITION BY pickup_location_id, dropoff_location_id
            ORDER BY pickup_datetime
            RANGE BETWEEN INTERVAL 300 SECOND PRECEDING AND INTERVAL 300 SECOND FOLLOWING
        ) - 1 AS partners
    FROM trips
)
SELECT
    pickup_location_id,
    count(*) AS trips,
    count(*) FILTER (partners > 0) AS poolable,
    (sum(partners) // 2)::BIGINT AS partner_pairs,
    avg((partners > 0)::INT) AS poolable_share
FROM partnered
GROUP BY ALL
