WITH dates AS (
    SELECT CAST(day AS DATE) AS full_date
    FROM generate_series(DATE '2010-01-01', DATE '2030-12-31', INTERVAL 1 DAY) AS days(day)
)
SELECT
    1000 + rank() OVER (ORDER BY full_date) AS date_id,
    full_date,
    year(full_date) AS year,
    printf('Q%d', quarter(full_date)) AS "quarter",
    month(full_date) AS month,
    day(full_date) AS day,
    dayname(full_date) AS day_of_week,
    if(isodow(full_date) > 5, 'Weekend', 'Weekday') AS day_category,
    (SELECT count(*) FROM $valid_trips WHERE pickup_date = full_date) AS pickups,
    (SELECT count(*) FROM $valid_trips WHERE dropoff_datetime::DATE = full_date) AS dropoffs
FROM dates
