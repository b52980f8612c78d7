WITH updates AS (
    SELECT location_id, borough, zone, service_zone
    FROM $load_zone_csv
    WHERE status = 'loaded'
    QUALIFY line_no = max(line_no) OVER (PARTITION BY location_id)
), stored AS (
    FROM $dim_locations
)
SELECT *, 'unchanged' AS outcome FROM stored ANTI JOIN updates USING (location_id)
UNION ALL
SELECT *, 'unchanged' FROM (FROM updates INTERSECT FROM stored)
UNION ALL
SELECT *, if(location_id IN (SELECT location_id FROM stored), 'updated', 'inserted')
FROM (FROM updates EXCEPT FROM stored)
