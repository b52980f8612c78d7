WITH steps AS (
    SELECT taxi_type, unnest([pickup_datetime, dropoff_datetime]) AS instant, unnest([1, -1]) AS step
    FROM $valid_trips
), levels AS (
    SELECT *, sum(step) OVER (PARTITION BY taxi_type ORDER BY instant)::BIGINT AS level FROM steps
)
SELECT taxi_type, instant::DATE AS pickup_date, level AS peak_trips, instant AS peak_at
FROM levels
WHERE step = 1
QUALIFY row_number() OVER (PARTITION BY taxi_type, instant::DATE ORDER BY level DESC, instant) = 1
