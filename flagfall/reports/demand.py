"""Reports on taxi demand by time and location."""

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    count_if,
    desc,
    explode,
    inline,
    lit,
    make_dt_interval,
    row_number,
    struct,
    try_divide,
    unix_date,
    weekday,
    zeroifnull,
)

from flagfall.functions import labels
from flagfall.functions.numbers import finite_avg, share_of_group_total, sum_if
from flagfall.functions.times import WEEKDAY_NAMES, hour_of, pickup_date, pickup_month
from flagfall.plans.dimensions import time_dimension, with_date_attributes
from flagfall.sources.scratch import materialize

TOP_ZONES = 10
MOVING_AVERAGE_DAYS = (7, 28)

# An hour is a spike if it reaches the minimum trip count and exceeds SPIKE_FACTOR * baseline.
SPIKE_MIN_TRIPS = 5
SPIKE_FACTOR = 4
BASELINE_WEEKS = 4


def _count_by(trips: DataFrame, *keys: Column | str) -> DataFrame:
    return trips.groupBy(*keys).agg(count("*").alias("trips"))


def explode_trip_endpoints(trips: DataFrame) -> DataFrame:
    """Explode each trip into two rows with ``location_id``, ``hour`` and ``direction`` columns."""
    endpoints = [
        struct(
            col(f"{endpoint}_location_id").alias("location_id"),
            lit(direction).alias("direction"),
            hour_of(f"{endpoint}_datetime"),
        )
        for endpoint, direction in (("pickup", "from"), ("dropoff", "to"))
    ]
    return trips.select("*", inline(array(*endpoints)))


def demand_by_hour_of_week(trips: DataFrame) -> DataFrame:
    """Count pickups for all 168 weekly hours, and average over that weekday's dates with data."""
    hourly_counts = _count_by(trips, pickup_date(), hour_of("pickup_datetime"))
    first_hour = F.min("hour").over(Window.partitionBy("pickup_date"))
    counts = (
        with_date_attributes(hourly_counts, "day_of_week")
        .withColumn("opens_day", col("hour") == first_hour)
        .groupBy("day_of_week", "hour")
        .agg(F.sum("trips").alias("trips"), count_if("opens_day").alias("days"))
    )
    time_spine = time_dimension(trips.sparkSession).select(
        explode(lit(list(WEEKDAY_NAMES))).alias("day_of_week"),
        "hour",
        "time_of_day_category",
    )
    days_with_data = F.sum("days").over(Window.partitionBy("day_of_week"))
    return (
        time_spine.join(counts, ["day_of_week", "hour"], "left")
        .fillna({"trips": 0})
        .withColumn("trips_per_day", col("trips") / days_with_data)
        .drop("days")
    )


def rank_busiest_zones(
    trips: DataFrame, zones: DataFrame, top_n: int = TOP_ZONES
) -> DataFrame:
    """Return the top known zones by pickups per month and taxi type, breaking ties by lower id."""
    group_keys = ("pickup_month", "taxi_type")
    rank_window = Window.partitionBy(*group_keys).orderBy(desc("trips"), "location_id")
    location_id = col("pickup_location_id").alias("location_id")
    return (
        _count_by(trips, pickup_month(), "taxi_type", location_id)
        .join(zones, "location_id")
        .withColumn("share", share_of_group_total("trips", *group_keys))
        .withColumn("zone_rank", row_number().over(rank_window).cast("long"))
        .where(col("zone_rank") <= top_n)
        .select(
            *group_keys, "zone_rank", "location_id", "borough", "zone", "trips", "share"
        )
    )


def compute_fleet_shares(trips: DataFrame, zones: DataFrame) -> DataFrame:
    """Count yellow, green and other pickups in every zone, with green split by trip type."""
    location_id = col("pickup_location_id").alias("location_id")
    is_yellow, is_green = (
        col("taxi_type").eqNullSafe(taxi_type) for taxi_type in ("yellow", "green")
    )
    trip_type = col("trip_type")
    return (
        zones.join(
            _count_by(trips, location_id, "taxi_type", trip_type), "location_id", "left"
        )
        .groupBy("location_id", "borough", "service_zone")
        .agg(
            sum_if(is_yellow, "trips").alias("yellow_trips"),
            sum_if(is_green, "trips").alias("green_trips"),
            sum_if(~is_yellow & ~is_green, "trips").alias("other_trips"),
            sum_if(is_green & (trip_type == labels.STREET_HAIL), "trips").alias(
                "green_hails"
            ),
            sum_if(is_green & (trip_type == labels.DISPATCH), "trips").alias(
                "green_dispatches"
            ),
            (sum_if(is_green, "trips") / F.sum("trips")).alias("green_share"),
        )
    )


def count_airport_trips(trips: DataFrame, zones: DataFrame) -> DataFrame:
    """Count trips from and to each airport, by the hour of the airport pickup or dropoff."""
    airports = zones.where(col("service_zone") == "Airport")
    return (
        explode_trip_endpoints(trips)
        .groupBy("location_id", "direction", "hour")
        .agg(
            count("*").alias("trips"),
            finite_avg("fare_amount").alias("avg_fare"),
            avg("trip_duration_minutes").alias("avg_minutes"),
        )
        .join(airports, "location_id")
        .select(
            "location_id",
            "direction",
            "hour",
            "zone",
            "trips",
            "avg_fare",
            "avg_minutes",
        )
    )


def compute_monthly_growth(trips: DataFrame) -> DataFrame:
    """Compute monthly pickups per zone, with month-over-month growth and year-to-date totals."""
    year = F.year("pickup_month")
    month = F.month("pickup_month")
    monthly_window = Window.partitionBy("pickup_location_id").orderBy(year * 12 + month)
    previous_month_window = monthly_window.rangeBetween(-1, -1)
    ytd_window = Window.partitionBy("pickup_location_id", year).orderBy(month)
    previous_trips = col("previous_trips")
    return (
        _count_by(
            trips.dropna(subset="pickup_location_id"),
            "pickup_location_id",
            pickup_month(),
        )
        .withColumn(
            "previous_trips", zeroifnull(F.sum("trips").over(previous_month_window))
        )
        .withColumn("growth", try_divide(col("trips") - previous_trips, previous_trips))
        .withColumn("year_to_date_trips", F.sum("trips").over(ytd_window))
    )


def compute_moving_averages(trips: DataFrame) -> DataFrame:
    """Compute daily pickups and trailing averages per zone, counting days without trips as 0."""
    daily_window = Window.partitionBy("pickup_location_id").orderBy(
        unix_date("pickup_date")
    )
    moving_averages = {
        f"avg_{days}_days": F.sum("trips").over(daily_window.rangeBetween(1 - days, 0))
        / days
        for days in MOVING_AVERAGE_DAYS
    }
    trips_with_location = trips.dropna(subset="pickup_location_id")
    return _count_by(
        trips_with_location, "pickup_location_id", pickup_date()
    ).withColumns(moving_averages)


def _weekday_baseline_window(*keys: str) -> WindowSpec:
    weekday_window = Window.partitionBy(*keys, weekday("pickup_date")).orderBy(
        unix_date("pickup_date")
    )
    return weekday_window.rangeBetween(-7 * BASELINE_WEEKS, -7)


def detect_spikes(trips: DataFrame) -> DataFrame:
    """Detect pickup spikes per zone against the mean for the same weekday and hour in prior weeks.

    A date is evaluated only if all of its baseline dates have data, so that recovery from an
    outage is not flagged as a spike.
    """
    hourly_counts = materialize(
        _count_by(
            trips, "pickup_location_id", pickup_date(), hour_of("pickup_datetime")
        ),
        "hourly-pickups",
    )
    eligible_dates = (
        hourly_counts.select("pickup_date")
        .distinct()
        .withColumn("weeks", count("*").over(_weekday_baseline_window()))
        .where(col("weeks") == BASELINE_WEEKS)
    )
    trip_count = col("trips")
    baseline = col("baseline")
    baseline_total = F.sum(trip_count).over(
        _weekday_baseline_window("pickup_location_id", "hour")
    )
    hour_start = col("pickup_date").cast("timestamp_ntz") + make_dt_interval(
        hours="hour"
    )
    return (
        hourly_counts.dropna(subset="pickup_location_id")
        .withColumn("baseline", zeroifnull(baseline_total) / BASELINE_WEEKS)
        .where((trip_count >= SPIKE_MIN_TRIPS) & (trip_count > SPIKE_FACTOR * baseline))
        .join(eligible_dates, "pickup_date", "left_semi")
        .select(
            "pickup_location_id",
            hour_start.alias("hour_start"),
            trip_count,
            baseline,
            (trip_count - baseline).alias("excess"),
        )
    )
