WITH priced AS (
    FROM $valid_trips WHERE isfinite(fare_amount)
), quartiles AS (
    SELECT
        pickup_location_id, dropoff_location_id,
        list_sort(list(fare_amount))[ceil(count(*) / 4)::BIGINT] AS q1,
        list_sort(list(fare_amount))[ceil(3 * count(*) / 4)::BIGINT] AS q3
    FROM priced
    GROUP BY ALL
    HAVING count(*) >= 20
)
SELECT
    pickup_location_id, dropoff_location_id, vendor_id, pickup_datetime, fare_amount, q1, q3,
    if(fare_amount > q3, 'high', 'low') AS side
FROM priced
JOIN quartiles USING (pickup_location_id, dropoff_location_id)
WHERE fare_amount NOT BETWEEN q1 - 3 * (q3 - q1) AND q3 + 3 * (q3 - q1)
