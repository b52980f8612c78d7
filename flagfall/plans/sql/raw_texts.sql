-- All raw rows under the bronze names, as text. A double's text reads back as the same double.
SELECT * RENAME (
    VendorID AS vendor_id, RatecodeID AS rate_code_id,
    PULocationID AS pickup_location_id, DOLocationID AS dropoff_location_id
),
    coalesce(tpep_pickup_datetime, lpep_pickup_datetime) AS pickup_datetime,
    coalesce(tpep_dropoff_datetime, lpep_dropoff_datetime) AS dropoff_datetime
FROM (
    SELECT 'yellow_tripdata' AS source_table, COLUMNS(*)::VARCHAR FROM yellow_tripdata
    UNION ALL BY NAME
    SELECT 'green_tripdata' AS source_table, COLUMNS(*)::VARCHAR FROM green_tripdata
    UNION ALL BY NAME
    SELECT 'text_tripdata' AS source_table, * FROM text_tripdata
)
