-- Raw rows with their slice, each field parsed as parsed_<name>, and the first infinite integer.
WITH trimmed AS (
    SELECT *, trim(COLUMNS(*), ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)) AS 'trimmed_\0'
    FROM $raw_texts
), parsed AS (
    SELECT
        *,
        TRY_CAST(replace(regexp_extract(
            COLUMNS('^trimmed_(.*_(?:id|count|type|distance|amount)|extra)$'),
            '(?i)^[+-]?((\d(_?\d)*\.?|(\d(_?\d)*)?\.\d(_?\d)*)(e[+-]?\d(_?\d)*)?|nan|inf|infinity)$'
        ), '_', '') AS DOUBLE) AS 'parsed_\1',
        TRY_CAST(regexp_extract(
            COLUMNS('^trimmed_((?:pickup|dropoff)_datetime)$'),
            '^(\d\d\d[1-9]|\d\d[1-9]0|\d[1-9]00|[1-9]000)-\d\d-\d\d'
                || '([ T]([01]\d|2[0-3]):[0-5]\d:[0-5]\d(\.\d{1,6})?)?$'
        ) AS TIMESTAMP) AS 'parsed_\1',
        regexp_extract(file_path, 'taxi_type=(\w+)/year=(\d{4})/month=(\d{1,2})', ['t', 'y', 'm'])
            AS by_folder,
        regexp_extract(file_path, '(\w+)_tripdata_(\d{4})-(\d{2})', ['t', 'y', 'm']) AS by_name
    FROM trimmed
)
SELECT
    *,
    CASE WHEN by_folder.t <> '' THEN by_folder WHEN by_name.t <> '' THEN by_name END AS slice,
    CASE
        WHEN isinf(parsed_vendor_id) THEN 'vendor_id'
        WHEN isinf(parsed_passenger_count) THEN 'passenger_count'
        WHEN isinf(parsed_rate_code_id) THEN 'rate_code_id'
        WHEN isinf(parsed_payment_type) THEN 'payment_type'
        WHEN isinf(parsed_pickup_location_id) THEN 'pickup_location_id'
        WHEN isinf(parsed_dropoff_location_id) THEN 'dropoff_location_id'
        WHEN isinf(parsed_trip_type) THEN 'trip_type'
    END AS infinite_column
FROM parsed
