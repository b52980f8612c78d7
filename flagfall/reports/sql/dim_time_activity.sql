SELECT
    2001 + hour AS time_id,
    CAST(make_time(hour, 0, 0) AS VARCHAR) AS time_value,
    hour,
    time_of_day_category,
    count(*) FILTER (direction = 'from') AS pickups,
    count(*) FILTER (direction = 'to') AS dropoffs
FROM $day_parts
LEFT JOIN $trip_ends USING (hour)
GROUP BY ALL
