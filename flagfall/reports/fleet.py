"""Reports on fleet movement and utilization."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    call_function,
    col,
    collect_list,
    count,
    count_if,
    explode,
    inline,
    lit,
    map_from_entries,
    struct,
    try_divide,
    try_element_at,
    zeroifnull,
)

from flagfall.functions.numbers import finite, sum_if
from flagfall.functions.rules import mean_speed, is_valid_for_speed
from flagfall.functions.times import (
    DAY,
    HOUR,
    MINUTE,
    SECOND,
    from_micros,
    hour_of,
    to_micros,
)
from flagfall.operators import timelines
from flagfall.operators.order_statistics import (
    add_cumulative_counts,
    interpolated_percentile,
)
from flagfall.plans.dimensions import with_zone_attributes
from flagfall.reports.demand import explode_trip_endpoints
from flagfall.schemas import ROUTE_COLUMNS, TRIP_NATURAL_KEY

# Longer trips are assumed to come from a meter that was left running.
MAX_OCCUPIED_DURATION = DAY

# A pickup more than this long after a dropoff is treated as unrelated to it.
MAX_WAIT = 60 * MINUTE

# Maximum difference in pickup time for two trips to be poolable.
POOLING_TIME_TOLERANCE = 300 * SECOND


def _add_interval_bounds(trips: DataFrame) -> DataFrame:
    start = to_micros("pickup_datetime")
    end = to_micros("dropoff_datetime")
    return trips.withColumns({"start": start, "end": end})


def build_travel_matrix(trips: DataFrame, zones: DataFrame) -> DataFrame:
    """Compute trip count, mean fare, and exact median and p90 duration in minutes per route."""
    duration_column = "trip_duration_minutes"
    fare = finite("fare_amount")
    histogram = (
        trips.dropna(subset=ROUTE_COLUMNS)
        .groupBy(*ROUTE_COLUMNS, duration_column)
        .agg(
            count("*").alias("count"),
            F.sum(fare).alias("fares"),
            count(fare).alias("priced"),
        )
    )
    measures = {
        "trips": F.sum("count"),
        "avg_fare": try_divide(F.sum("fares"), F.sum("priced")),
        "median_minutes": interpolated_percentile(duration_column, 0.5),
        "p90_minutes": interpolated_percentile(duration_column, 0.9),
    }
    routes = (
        add_cumulative_counts(histogram, ROUTE_COLUMNS, duration_column)
        .groupBy(*ROUTE_COLUMNS)
        .agg(*[measure.alias(name) for name, measure in measures.items()])
    )
    routes = with_zone_attributes(
        routes, zones, "pickup_location_id", pickup_zone="zone"
    )
    routes = with_zone_attributes(
        routes, zones, "dropoff_location_id", dropoff_zone="zone"
    )
    return routes.select(*ROUTE_COLUMNS, "pickup_zone", "dropoff_zone", *measures)


def compute_hourly_speeds(trips: DataFrame, zones: DataFrame) -> DataFrame:
    """Compute mean speed per pickup borough and hour, and its ratio to the borough's maximum."""
    max_speed = F.max("mph").over(Window.partitionBy("borough"))
    return (
        with_zone_attributes(
            trips.where(is_valid_for_speed()),
            zones,
            "pickup_location_id",
            borough="borough",
        )
        .groupBy("borough", hour_of("pickup_datetime"))
        .agg(count("*").alias("trips"), mean_speed().alias("mph"))
        .withColumn("relative_speed", try_divide("mph", max_speed))
    )


def compute_net_flows(trips: DataFrame) -> DataFrame:
    """Compute dropoffs minus pickups per zone for all 24 hours, with a running total."""
    is_pickup = col("direction") == "from"
    counts = struct(
        count_if(is_pickup).alias("pickups"), count_if(~is_pickup).alias("dropoffs")
    )
    hour_counts = try_element_at("by_hour", "hour")
    cumulative_window = Window.partitionBy("location_id").orderBy("hour")
    return (
        explode_trip_endpoints(trips)
        .dropna(subset="location_id")
        .groupBy("location_id", "hour")
        .agg(counts.alias("counts"))
        .groupBy("location_id")
        .agg(map_from_entries(collect_list(struct("hour", "counts"))).alias("by_hour"))
        .withColumn("hour", explode(lit(list(range(24))).cast("array<long>")))
        .withColumns(
            {name: zeroifnull(hour_counts[name]) for name in ("pickups", "dropoffs")}
        )
        .withColumn("net_inflow", col("dropoffs") - col("pickups"))
        .withColumn("running_inflow", F.sum("net_inflow").over(cumulative_window))
        .drop("by_hour")
    )


def compute_peak_concurrency(trips: DataFrame) -> DataFrame:
    """Compute peak concurrent trips per taxi type and day, and when the peak first occurs."""
    peak_at = from_micros("peak_at")
    return timelines.compute_daily_peak_concurrency(
        _add_interval_bounds(trips), ["taxi_type"]
    ).select(
        "taxi_type",
        peak_at.cast("date").alias("pickup_date"),
        col("peak").alias("peak_trips"),
        peak_at.alias("peak_at"),
    )


def compute_occupied_time(trips: DataFrame) -> DataFrame:
    """Compute active trips and occupied minutes per taxi type and clock hour."""
    intervals = _add_interval_bounds(trips).where(
        col("end") - col("start") <= MAX_OCCUPIED_DURATION
    )
    return (
        timelines.split_into_periods(intervals, HOUR)
        .groupBy("taxi_type", "period_start")
        .agg(
            from_micros("period_start").alias("hour_start"),
            count("*").alias("active_trips"),
            F.sum(col("overlap") / MINUTE).alias("occupied_minutes"),
        )
        .drop("period_start")
    )


def compute_waits_after_dropoff(trips: DataFrame) -> DataFrame:
    """Compute the mean wait from a dropoff to the next pickup, per taxi type and zone."""
    endpoints = [
        struct(
            col(f"{endpoint}_location_id").alias("location_id"),
            to_micros(f"{endpoint}_datetime").alias("at"),
            lit(endpoint == "pickup").alias("is_target"),
        )
        for endpoint in ("pickup", "dropoff")
    ]
    join_keys = ["taxi_type", "location_id"]
    events = trips.select("taxi_type", inline(array(*endpoints))).dropna(
        subset="location_id"
    )
    dropoff_count = col("waiting")
    wait_micros = col("wait")
    matched_count = sum_if(wait_micros.isNotNull(), dropoff_count)
    return (
        timelines.asof_join_forward(events, join_keys, MAX_WAIT)
        .groupBy(*join_keys)
        .agg(
            F.sum(dropoff_count).alias("dropoffs"),
            matched_count.alias("matched"),
            try_divide(
                F.sum(wait_micros / SECOND * dropoff_count), matched_count
            ).alias("avg_wait_seconds"),
        )
    )


def compute_pooling_potential(trips: DataFrame) -> DataFrame:
    """Count trips per pickup zone that share a route and approximate pickup time with another.

    Trips are first deduplicated by natural key, so that no trip matches its own duplicate.
    """
    departures = (
        trips.dropna(subset=ROUTE_COLUMNS)
        .select(*TRIP_NATURAL_KEY)
        .distinct()
        .withColumn("at", to_micros("pickup_datetime"))
    )
    trip_count = col("events")
    neighbour_count = col("neighbours")
    return (
        timelines.count_neighbours(departures, ROUTE_COLUMNS, POOLING_TIME_TOLERANCE)
        .groupBy("pickup_location_id")
        .agg(
            F.sum(trip_count).alias("trips"),
            sum_if(neighbour_count > 0, trip_count).alias("poolable"),
            call_function("div", F.sum(trip_count * neighbour_count), lit(2)).alias(
                "partner_pairs"
            ),
        )
        .withColumn("poolable_share", col("poolable") / col("trips"))
    )
