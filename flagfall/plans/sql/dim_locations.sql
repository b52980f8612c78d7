SELECT * FROM taxi_zone_lookup AS zones(location_id, borough, zone, service_zone)
