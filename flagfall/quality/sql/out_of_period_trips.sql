SELECT
    taxi_type, year, month,
    (12 * year + month) - (12 * year(pickup_datetime) + month(pickup_datetime)) AS months_late,
    count(*) AS row_count,
    count(*) / sum(count(*)) OVER (PARTITION BY taxi_type, year, month) AS share,
    count(DISTINCT CAST(pickup_datetime AS DATE)) AS pickup_days
FROM standardized_trips
GROUP BY taxi_type, year, month, months_late
