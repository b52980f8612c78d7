SELECT *, trips / sum(trips) OVER (PARTITION BY pickup_borough, day_category) AS share_of_origin
FROM (
    SELECT
        origin.Borough AS pickup_borough,
        destination.Borough AS dropoff_borough,
        CASE WHEN in_calendar THEN if(isodow(pickup_date) >= 6, 'Weekend', 'Weekday') END
            AS day_category,
        count(*) AS trips,
        sum(finite_total) AS revenue
    FROM $valid_trips
    LEFT JOIN taxi_zone_lookup AS origin ON origin.LocationID = pickup_location_id
    LEFT JOIN taxi_zone_lookup AS destination ON destination.LocationID = dropoff_location_id
    GROUP BY ALL
)
