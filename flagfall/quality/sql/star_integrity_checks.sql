WITH cells AS (
    -- The row that does not count gives every column a result even if the fact is empty.
    FROM (
        SELECT COLUMNS(*)::VARCHAR, true AS counts FROM $fct_trip
        UNION ALL BY NAME SELECT false AS counts
    )
    UNPIVOT INCLUDE NULLS (value FOR fact_column IN (
        pickup_date_id, dropoff_date_id, pickup_time_id, dropoff_time_id, pickup_location_id,
        dropoff_location_id, payment_id, rate_code_id, taxi_type_id
    ))
), ids(suffix, id) AS (
    SELECT 'date_id', unnest(generate_series(1001, 8670))
    UNION ALL SELECT 'time_id', unnest(generate_series(2001, 2024))
    UNION ALL SELECT 'location_id', LocationID FROM taxi_zone_lookup
    UNION ALL SELECT 'payment_id', payment_id FROM $dim_payments
    UNION ALL SELECT 'rate_code_id', rate_id FROM $dim_rate_types
    UNION ALL SELECT 'taxi_type_id', unnest([1, 2])
)
SELECT
    fact_column,
    count(*) FILTER (counts) AS row_count,
    count(*) FILTER (counts AND value IS NULL) AS null_rows,
    count(value) FILTER (id IS NULL) AS orphan_rows,
    count(DISTINCT value) FILTER (id IS NULL) AS orphan_values
FROM cells
LEFT JOIN ids ON regexp_replace(fact_column, '^(pickup|dropoff)_', '') = suffix AND value = id::VARCHAR
GROUP BY ALL
