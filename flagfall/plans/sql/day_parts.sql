-- The 24 hours, each with its part of the day.
SELECT unnest(generate_series(first_hour, last_hour)) AS hour, time_of_day_category
FROM (
    VALUES ('Midnight', 0, 4), ('Morning', 5, 11), ('Afternoon', 12, 16), ('Evening', 17, 20),
        ('Night', 21, 23)
) AS parts(time_of_day_category, first_hour, last_hour)
