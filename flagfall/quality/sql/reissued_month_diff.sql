WITH editions AS (
    SELECT
        *,
        (passenger_count, trip_distance, rate_code_id, payment_type, fare_amount, extra, tip_amount,
            trip_type) AS details
    FROM $appended_bronze
    QUALIFY count(DISTINCT is_new) OVER (PARTITION BY taxi_type, year, month) = 2
), trips AS (
    SELECT
        taxi_type, year, month,
        list_sort(list(details) FILTER (NOT is_new)) AS stored,
        list_sort(list(details) FILTER (is_new)) AS delivered
    FROM editions
    GROUP BY taxi_type, year, month, vendor_id, pickup_datetime, dropoff_datetime,
        pickup_location_id, dropoff_location_id, total_amount
)
SELECT
    taxi_type, year, month,
    CASE
        WHEN stored IS NULL THEN 'added'
        WHEN delivered IS NULL THEN 'removed'
        WHEN stored IS NOT DISTINCT FROM delivered THEN 'unchanged'
        ELSE 'changed'
    END AS outcome,
    count(*) AS trips,
    coalesce(sum(len(stored)), 0)::BIGINT AS stored_rows,
    coalesce(sum(len(delivered)), 0)::BIGINT AS new_rows
FROM trips
GROUP BY ALL
