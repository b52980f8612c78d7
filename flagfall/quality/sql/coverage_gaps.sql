-- Lists every missing date, then groups consecutive ones.
WITH covered AS (
    SELECT DISTINCT taxi_type, CAST(pickup_datetime AS DATE) AS day
    FROM standardized_trips
    WHERE year(pickup_datetime) = year AND month(pickup_datetime) = month
), missing AS (
    SELECT taxi_type, unnest(generate_series(min(day), max(day), INTERVAL 1 DAY))::DATE AS day
    FROM covered
    GROUP BY taxi_type
    EXCEPT
    FROM covered
), runs AS (
    SELECT *, day - row_number() OVER (PARTITION BY taxi_type ORDER BY day)::INT AS run FROM missing
)
SELECT taxi_type, min(day) AS gap_start, max(day) AS gap_end, count(*) AS gap_days
FROM runs
GROUP BY taxi_type, run
