-- The n-th refund of a kind cancels the n-th charge of that kind.
WITH charges AS (
    SELECT
        taxi_type, vendor_id, pickup_datetime, dropoff_datetime, pickup_location_id,
        dropoff_location_id, fare_amount AS fare
    FROM $valid_trips
    WHERE isfinite(fare_amount)
), refunds AS (
    SELECT
        taxi_type, vendor_id, pickup_datetime, dropoff_datetime, pickup_location_id,
        dropoff_location_id, -fare_amount AS fare
    FROM standardized_trips
    WHERE isfinite(fare_amount) AND fare_amount < 0 AND pickup_datetime IS NOT NULL
), entries AS (
    SELECT *, 'kept' AS kind FROM (FROM charges EXCEPT ALL FROM refunds)
    UNION ALL SELECT *, 'cancelled' FROM (FROM charges INTERSECT ALL FROM refunds)
    UNION ALL SELECT *, 'refund' FROM refunds
)
SELECT
    taxi_type,
    CAST(date_trunc('month', pickup_datetime) AS DATE) AS pickup_month,
    count(*) FILTER (kind <> 'refund') AS charges,
    count(*) FILTER (kind = 'refund') AS reversals,
    count(*) FILTER (kind = 'cancelled') AS cancelled,
    sum(if(kind <> 'refund', fare, 0)) AS gross_fare,
    sum(if(kind = 'kept', fare, 0)) AS net_fare
FROM entries
GROUP BY ALL
