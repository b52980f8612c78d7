WITH gaps AS (
    SELECT
        file_path,
        VendorID AS vendor_id,
        [fare_amount, extra, transit_tax, tip_amount, tolls_amount, improvement_surcharge,
            congestion_surcharge, airport_fee] AS charges,
        CASE WHEN isfinite(total_amount) AND len(list_filter(charges, lambda c: NOT isfinite(c))) = 0
            THEN abs(total_amount - coalesce(list_sum(charges), 0)) END AS gap
    FROM yellow_tripdata
)
SELECT
    file_path, vendor_id,
    count(*) AS row_count,
    count(*) FILTER (gap IS NULL) AS unchecked_rows,
    count(*) FILTER (gap > 0.015) AS mismatched_rows,
    coalesce(sum(gap) FILTER (gap > 0.015), 0) AS gap_sum
FROM gaps
GROUP BY ALL
