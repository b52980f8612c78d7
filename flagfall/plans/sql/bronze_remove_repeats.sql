SELECT *, count(*) AS copies FROM standardized_trips GROUP BY ALL
