WITH cells AS (
    SELECT source_table, cell.*
    FROM $parsed_rows, LATERAL (
        VALUES
            ('vendor_id', vendor_id, parsed_vendor_id, true),
            ('pickup_datetime', pickup_datetime, epoch(parsed_pickup_datetime), false),
            ('dropoff_datetime', dropoff_datetime, epoch(parsed_dropoff_datetime), false),
            ('passenger_count', passenger_count, parsed_passenger_count, true),
            ('trip_distance', trip_distance, parsed_trip_distance, false),
            ('rate_code_id', rate_code_id, parsed_rate_code_id, true),
            ('payment_type', payment_type, parsed_payment_type, true),
            ('fare_amount', fare_amount, parsed_fare_amount, false),
            ('extra', extra, parsed_extra, false),
            ('tip_amount', tip_amount, parsed_tip_amount, false),
            ('total_amount', total_amount, parsed_total_amount, false),
            ('pickup_location_id', pickup_location_id, parsed_pickup_location_id, true),
            ('dropoff_location_id', dropoff_location_id, parsed_dropoff_location_id, true),
            ('trip_type', trip_type, parsed_trip_type, true)
    ) AS cell(column_name, raw, parsed, is_integer)
    WHERE slice IS NOT NULL AND infinite_column IS NULL
)
SELECT
    source_table, column_name,
    count(*) AS row_count,
    count(*) FILTER (raw IS NULL) AS missing,
    count(*) FILTER (raw IS NOT NULL AND stored IS NULL) AS lost,
    count(*) FILTER (is_integer AND stored <> parsed) AS truncated
FROM (SELECT *, if(is_integer, TRY_CAST(trunc(parsed) AS BIGINT), parsed) AS stored FROM cells)
GROUP BY ALL
