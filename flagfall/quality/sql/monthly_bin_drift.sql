-- Half the summed differences of two sets of shares is one minus their overlap.
WITH shares AS (
    SELECT
        taxi_type, year, month, measure_name, bin,
        sum(count(*)) OVER (PARTITION BY taxi_type, year, month, measure_name)::BIGINT AS trips,
        count(*) / trips AS share
    FROM $binned_trips
    UNPIVOT (bin FOR measure_name IN (trip_duration_bin, distance_bin, fare_amount_bin, tip_amount_bin))
    GROUP BY taxi_type, year, month, measure_name, bin
)
SELECT
    this.taxi_type, this.year, this.month, this.measure_name, this.trips,
    previous.trips AS previous_trips,
    1 - sum(if(this.bin = previous.bin, least(this.share, previous.share), 0)) AS drift
FROM shares AS this
JOIN shares AS previous
    ON previous.taxi_type = this.taxi_type
    AND previous.measure_name = this.measure_name
    AND previous.year = if(this.month = 1, this.year - 1, this.year)
    AND previous.month = if(this.month = 1, 12, this.month - 1)
GROUP BY ALL
