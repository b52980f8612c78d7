WITH records AS (
    SELECT
        *,
        NOT (bad_passengers OR bad_fare OR bad_distance OR bad_interval) AS is_valid,
        (epoch_us(dropoff_datetime) - epoch_us(pickup_datetime)) / 1e6 AS seconds,
        pickup_location_id IN (SELECT LocationID FROM taxi_zone_lookup)
            AND dropoff_location_id IN (SELECT LocationID FROM taxi_zone_lookup) AS is_located
    FROM $flagged_rows
)
SELECT
    vendor_id, year, month,
    count(*) AS row_count,
    count(*) FILTER (bad_passengers) AS no_passengers,
    count(*) FILTER (is_located IS NOT TRUE) AS unknown_zone,
    count(*) FILTER (is_valid) AS valid_rows,
    count(*) FILTER (is_valid AND trip_distance * 36 > seconds) AS too_fast,
    count(*) FILTER (is_valid AND seconds > 6 * 3600) AS too_long,
    avg(is_valid::INT) AS valid_share
FROM records
GROUP BY ALL
