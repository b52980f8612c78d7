WITH pickups AS (
    SELECT pickup_date, dayname(pickup_date) AS day_of_week, hour(pickup_datetime) AS hour
    FROM $valid_trips
    WHERE in_calendar
), week AS (
    SELECT dayname(DATE '2024-01-01' + unnest(range(7))::INT) AS day_of_week, * FROM $day_parts
), days AS (
    SELECT day_of_week, count(DISTINCT pickup_date) AS dates FROM pickups GROUP BY ALL
)
SELECT
    day_of_week, hour, time_of_day_category,
    count(pickup_date) AS trips,
    count(pickup_date) / max(dates) AS trips_per_day
FROM week
LEFT JOIN pickups USING (day_of_week, hour)
LEFT JOIN days USING (day_of_week)
GROUP BY ALL
