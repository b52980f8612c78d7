SELECT pickup_date, pickup_location_id, count(*) AS trips, sum(finite_total) AS revenue
FROM $valid_trips
WHERE pickup_date BETWEEN '2023-12-25' AND '2023-12-31' AND payment_type = 1
GROUP BY ALL
