-- The list holds the names of the codes 0 to 6.
SELECT rate_id, coalesce(name, 'Other') AS rate_type
FROM (SELECT DISTINCT rate_code_id AS rate_id FROM $keyed_trips)
LEFT JOIN (
    SELECT
        unnest(range(7)) AS rate_id,
        unnest([
            'Unknown', 'Standard rate', 'JFK', 'Newark', 'Nassau or Westchester',
            'Negotiated fare', 'Group ride'
        ]) AS name
) USING (rate_id)
