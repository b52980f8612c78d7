-- The files that the raw tables offer, with their sizes.
SELECT split_part(file_path, '/', -1) AS file_name, count(*) AS row_count
FROM $raw_texts
GROUP BY ALL
