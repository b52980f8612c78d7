WITH trips AS (SELECT count(*) FROM $valid_trips)
SELECT *
FROM (
    VALUES
        ('sl_trip_data', 'silver', (FROM trips)),
        ('fct_trip', 'gold', (FROM trips)),
        ('trip_metrics', 'gold', (FROM trips)),
        ('dim_date', 'gold', 7670),
        ('dim_time', 'gold', 24),
        ('dim_taxi_types', 'gold', 2),
        ('dim_locations', 'gold', (SELECT count(*) FROM taxi_zone_lookup)),
        ('dim_payments', 'gold', (SELECT count(*) FROM $dim_payments)),
        ('dim_rate_types', 'gold', (SELECT count(*) FROM $dim_rate_types))
) AS built(table_name, layer, row_count)
