WITH requests AS (
    SELECT * REPLACE (
        if(len(years) > 0, years, [year(requested_at) - 1, year(requested_at)]) AS years,
        if(len(taxi_types) > 0, taxi_types, ['yellow', 'green']) AS taxi_types,
        if(len(months) > 0, months, generate_series(1, 12)) AS months
    )
    FROM acquire_requests
), wanted AS (
    SELECT DISTINCT
        request_id, force_reprocess, taxi_type, y, m,
        printf('taxi_type=%s/year=%d/month=%02d/', taxi_type, y, m) AS folder,
        printf('%s_tripdata_%d-%02d.parquet', taxi_type, y, m) AS file_name
    FROM requests, unnest(years) AS a(y), unnest(taxi_types) AS b(taxi_type), unnest(months) AS c(m)
    WHERE NOT (y = year(requested_at) AND m > month(requested_at))
)
SELECT request_id, taxi_type, y AS year, m AS month, file_name, folder || file_name AS landing_path
FROM wanted
WHERE folder IS NOT NULL
    AND (force_reprocess OR NOT EXISTS (FROM landing_files WHERE starts_with(file_path, folder)))
