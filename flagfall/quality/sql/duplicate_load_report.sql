SELECT
    taxi_type, year, month,
    sum(copies)::BIGINT AS row_count,
    count(*) AS distinct_rows,
    (sum(copies) - count(*))::BIGINT AS surplus_rows,
    min(copies) AS min_copies,
    max(copies) AS max_copies,
    min(copies) >= 2 AS reloaded
FROM $bronze_remove_repeats
GROUP BY ALL
