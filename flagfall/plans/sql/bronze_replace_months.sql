SELECT * EXCLUDE (is_new, pickup_date, is_trip)
FROM $appended_bronze
QUALIFY is_new = bool_or(is_new) OVER (PARTITION BY taxi_type, year, month)
