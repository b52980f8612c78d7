SELECT
    CAST(fleets.id AS BIGINT) AS taxi_type_id,
    fleets.name AS taxi_type,
    count(trips.taxi_type) AS trips,
    sum(finite_total) AS revenue
FROM (VALUES (1, 'Green Taxi', 'green'), (2, 'Yellow Taxi', 'yellow')) AS fleets(id, name, colour)
FULL JOIN $valid_trips AS trips ON trips.taxi_type = colour
GROUP BY fleets.id, fleets.name
