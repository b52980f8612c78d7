-- Silver rows with their bins. A bin's position in its list is the number of limits passed.
SELECT
    *,
    ['short', 'medium', 'long'][
        1 + (trip_duration_minutes >= 10)::INT + (trip_duration_minutes > 30)::INT
    ] AS trip_duration_bin,
    ['0-2 miles', '2-5 miles', '5+ miles'][
        1 + (trip_distance >= 2)::INT + (trip_distance > 5)::INT
    ] AS distance_bin,
    ['low', 'medium', 'high'][
        1 + (fare_amount >= 10)::INT + (fare_amount > 30)::INT
    ] AS fare_amount_bin,
    coalesce((
        SELECT label
        FROM (VALUES ('no tip', 0, 0), ('low', 0.01, 2), ('standard', 2.01, 5)) AS bins(label, low, high)
        WHERE tip_amount >= low::DOUBLE AND tip_amount <= high::DOUBLE
    ), 'generous') AS tip_amount_bin
FROM $keyed_trips
