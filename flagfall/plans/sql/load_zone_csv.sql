WITH split AS (
    SELECT
        *,
        regexp_extract(
            line_text,
            '^("(?:[^"]|"")*"|[^",]*)' || repeat(',("(?:[^"]|"")*"|[^",]*)', 3) || '$',
            ['a', 'b', 'c', 'd']
        ) AS raw
    FROM zone_csv_lines
), unquoted AS (
    SELECT
        *,
        list_transform(
            [raw.a, raw.b, raw.c, raw.d],
            lambda field: nullif(if(field[1] = '"', replace(field[2:-2], '""', '"'), field), '')
        ) AS fields
    FROM split
), checked AS (
    SELECT *, CASE WHEN regexp_full_match(fields[1], '\d{1,18}') THEN fields END AS record
    FROM unquoted
)
SELECT
    line_no,
    CASE
        WHEN line_text = 'LocationID,Borough,Zone,service_zone' THEN 'header'
        WHEN record IS NOT NULL THEN 'loaded'
        ELSE 'rejected'
    END AS status,
    CAST(record[1] AS BIGINT) AS location_id,
    record[2] AS borough,
    record[3] AS zone,
    record[4] AS service_zone
FROM checked
