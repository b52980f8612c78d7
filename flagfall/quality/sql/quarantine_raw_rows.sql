SELECT
    source_table, file_path,
    if(slice IS NULL, 'bad_path', 'infinite_integer') AS reason,
    if(slice IS NULL, NULL, infinite_column) AS bad_column,
    count(*) AS row_count
FROM $parsed_rows
WHERE slice IS NULL OR infinite_column IS NOT NULL
GROUP BY ALL
