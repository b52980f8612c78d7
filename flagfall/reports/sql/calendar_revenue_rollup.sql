SELECT
    grain,
    CASE WHEN in_calendar AND grain <> 'total' THEN year(pickup_date) END AS year,
    CASE WHEN in_calendar AND grain IN ('month', 'quarter') THEN 'Q' || quarter(pickup_date) END
        AS quarter,
    CASE WHEN in_calendar AND grain = 'month' THEN month(pickup_date) END AS month,
    count(*) AS trips,
    sum(finite_total) AS revenue
FROM (SELECT *, unnest(['month', 'quarter', 'year', 'total']) AS grain FROM $valid_trips)
GROUP BY ALL
