SELECT
    table_name,
    layer = 'silver' AS rebuilt,
    CASE WHEN layer = 'silver' THEN (SELECT count(*) FROM $appended_bronze WHERE is_trip)
        ELSE row_count END AS row_count
FROM $build_warehouse
