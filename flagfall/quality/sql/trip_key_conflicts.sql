SELECT
    trip_id,
    min(pickup_datetime) AS pickup_datetime,
    count(*) AS row_count,
    count(DISTINCT silver) AS versions,
    count(DISTINCT silver) > 1 AS conflicting
FROM $sl_trip_data AS silver
GROUP BY trip_id
HAVING count(*) > 1
