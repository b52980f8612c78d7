WITH wanted AS (
    SELECT
        unnest(['yellow', 'green']) AS taxi_type,
        year(first_day) AS year,
        month(first_day) AS month
    FROM generate_series(DATE '2023-01-01', DATE '2024-05-01', INTERVAL 1 MONTH) AS days(first_day)
), named AS (
    SELECT
        *,
        printf('taxi_type=%s/year=%d/month=%02d/', taxi_type, year, month) AS folder,
        printf('%s_tripdata_%d-%02d.parquet', taxi_type, year, month) AS file_name
    FROM wanted
), judged AS (
    SELECT
        *,
        CASE
            WHEN EXISTS (FROM landing_files WHERE starts_with(file_path, folder)) THEN 'skipped'
            WHEN row_count IS NULL THEN 'not_found'
            ELSE 'landed'
        END AS status
    FROM named
    LEFT JOIN $published_files USING (file_name)
)
SELECT taxi_type, year, month, folder, status, if(status = 'landed', row_count, 0) AS rows_landed
FROM judged
