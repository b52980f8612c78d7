SELECT
    pickup_date,
    count(*) FILTER (NOT is_new) AS trips_before,
    count(*) AS trips_after,
    bool_or(is_new) AS refreshed
FROM $appended_bronze
WHERE is_trip
GROUP BY ALL
