-- The list holds the names of the codes 0 to 6.
SELECT payment_id, coalesce(name, 'Other') AS payment_method
FROM (SELECT DISTINCT payment_type AS payment_id FROM $keyed_trips)
LEFT JOIN (
    SELECT
        unnest(range(7)) AS payment_id,
        unnest(['Unknown', 'Credit card', 'Cash', 'No charge', 'Dispute', 'Unknown', 'Voided trip'])
            AS name
) USING (payment_id)
