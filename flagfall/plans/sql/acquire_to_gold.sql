-- Each published file is landed by the first run in or after its month.
WITH runs AS (
    SELECT run_date, unnest(['yellow', 'green']) AS taxi_type
    FROM unnest([DATE '2024-03-15', DATE '2024-04-15', DATE '2024-05-15']) AS days(run_date)
), published AS (
    SELECT
        regexp_extract(
            file_path, '(?:^|/)(yellow|green)_tripdata_(\d{4}-(?:0[1-9]|1[0-2]))\.parquet$', ['t', 'm']
        ) AS file,
        infinite_column IS NULL AS loads,
        loads AND TRY_CAST(trunc(parsed_passenger_count) AS BIGINT) > 0
            AND parsed_fare_amount > 0 AND NOT isnan(parsed_fare_amount)
            AND parsed_trip_distance > 0 AND NOT isnan(parsed_trip_distance)
            AND parsed_dropoff_datetime > parsed_pickup_datetime AS is_trip,
        parsed_total_amount AS total
    FROM $parsed_rows
)
SELECT
    run_date, taxi_type,
    count(DISTINCT file.m) FILTER (is_new) AS months_landed,
    count(file.m) FILTER (is_new) AS rows_landed,
    count(*) FILTER (loads) AS bronze_rows,
    count(*) FILTER (is_trip) AS silver_rows,
    count(*) FILTER (is_trip) AS fact_rows,
    sum(total) FILTER (is_trip AND isfinite(total)) AS revenue
FROM (
    SELECT *, greatest(file.m, '2024-03') = strftime(run_date, '%Y-%m') AS is_new
    FROM runs
    LEFT JOIN published
        ON file.t = taxi_type AND file.m BETWEEN '2023-01' AND strftime(run_date, '%Y-%m')
)
GROUP BY ALL
