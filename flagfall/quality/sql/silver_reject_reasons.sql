SELECT *, row_count / sum(row_count) OVER (PARTITION BY taxi_type, year, month) AS share
FROM (
    SELECT
        taxi_type, year, month, bad_passengers, bad_fare, bad_distance, bad_interval,
        count(*) AS row_count
    FROM $flagged_rows
    GROUP BY ALL
)
