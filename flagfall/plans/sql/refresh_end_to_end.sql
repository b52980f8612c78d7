SELECT
    taxi_type, pickup_date,
    count(*) AS bronze_rows,
    count(*) FILTER (is_trip) AS silver_rows,
    count(*) FILTER (is_trip) AS fact_rows,
    sum(total_amount) FILTER (is_trip AND isfinite(total_amount)) AS revenue
FROM $appended_bronze
GROUP BY ALL
