SELECT
    taxi_type, year, month,
    count(*) FILTER (NOT is_new) AS rows_before,
    count(*) FILTER (is_new) AS rows_added,
    count(*) AS rows_after,
    count(DISTINCT pickup_date) AS pickup_days
FROM $appended_bronze
GROUP BY ALL
