SELECT *
FROM $keyed_trips
QUALIFY row_number() OVER (
    PARTITION BY trip_id
    ORDER BY year DESC, month DESC, passenger_count DESC, trip_distance DESC, fare_amount DESC,
        tip_amount DESC NULLS LAST, total_amount DESC NULLS LAST, taxi_type DESC,
        trip_type DESC NULLS LAST, rate_code_id DESC, payment_type DESC
) = 1
