-- The trips from which a speed can be derived, with their duration in hours.
SELECT *, micros / 3.6e9 AS hours
FROM $valid_trips
WHERE trip_distance <= 100 AND micros BETWEEN 60e6 AND 3 * 3.6e9
