SELECT
    request_id, year, taxi_type,
    count(DISTINCT file_name) AS new_files,
    printf('taxi_type=%s/year=%d/month=*/*.parquet', taxi_type, year) AS input_pattern
FROM $acquire_plan
JOIN $published_files USING (file_name)
GROUP BY ALL
