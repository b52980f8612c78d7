SELECT
    pickup_date,
    count(*) FILTER (NOT is_new) AS trips_before,
    count(*) FILTER (stays) AS trips_after,
    sum(total_amount) FILTER (NOT is_new AND isfinite(total_amount)) AS revenue_before,
    sum(total_amount) FILTER (stays AND isfinite(total_amount)) AS revenue_after,
    count(*) FILTER (stays) AS silver_rows,
    count(*) FILTER (stays) AS metrics_rows
FROM (
    SELECT *, is_new = bool_or(is_new) OVER (PARTITION BY taxi_type, year, month) AS stays
    FROM $appended_bronze
)
WHERE is_trip
GROUP BY ALL
