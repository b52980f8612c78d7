"""Approximate reports that shuffle kilobytes of mergeable sketches instead of trip rows."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrays_zip,
    call_function,
    col,
    concat_ws,
    count,
    date_add,
    explode,
    greatest,
    grouping,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    least,
    lit,
    percentile_approx,
    split,
    struct,
    when,
    xxhash64,
)

from flagfall.functions.keys import row_hash
from flagfall.functions.numbers import finite
from flagfall.functions.times import pickup_date
from flagfall.schemas import (
    BINARY,
    DATE,
    LONG,
    ROUTE_COLUMNS,
    SLICE_COLUMNS,
    TRIP_NATURAL_KEY,
    build_schema,
)
from flagfall.sources.tables import TableLayout

MEASURES = ("fare_amount", "trip_distance", "trip_duration_minutes")
PERCENTILES = (25, 50, 75, 90, 99)

# The relative rank error of an estimated quantile is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 1000

# 2**14 HyperLogLog buckets take at most 16 KB and give a standard error of 0.8%.
HLL_BUCKET_BITS = 14

# Tracking this many routes limits each count's error to 0.03% of a taxi type's trips.
MAX_TRACKED_ROUTES = 10_000

# Halfway between the share that must be reported (0.2%) and the share that must not (0.1%).
HEAVY_HITTER_MIN_SHARE = 0.0015

WEEK_DAYS = 7

ROUTE_SUMMARY_LAYOUT = TableLayout(
    build_schema(pickup_date=DATE, trips=LONG, routes=BINARY)
)


def estimate_quantiles(trips: DataFrame) -> DataFrame:
    """Estimate percentiles of fare, distance and duration per slice (taxi type, year, month).

    ``trips`` must include the ``year`` and ``month`` columns.
    """
    quantiles = [percentile / 100 for percentile in PERCENTILES]
    summaries = [
        struct(
            lit(measure).alias("measure_name"),
            count(finite(measure)).alias("value_count"),
            percentile_approx(finite(measure), quantiles, QUANTILE_ACCURACY).alias(
                "estimate"
            ),
        )
        for measure in MEASURES
    ]
    percentiles = lit(list(PERCENTILES)).cast("array<long>").alias("percentile")
    return (
        trips.groupBy(*SLICE_COLUMNS)
        .agg(array(*summaries).alias("summaries"))
        .select(*SLICE_COLUMNS, percentiles, inline("summaries"))
        .where(col("value_count") > 0)
        .withColumn("estimates", arrays_zip("percentile", "estimate"))
        .select(*SLICE_COLUMNS, "measure_name", "value_count", inline("estimates"))
        .select(*SLICE_COLUMNS, "measure_name", "percentile", "value_count", "estimate")
    )


def estimate_distinct_trips(trips: DataFrame) -> DataFrame:
    """Count rows and estimate distinct trips per slice, per taxi type and in total.

    A large gap between the counts suggests duplicate loads. Coarser grains merge the per-slice
    sketches, so a trip that appears in two monthly files is counted once. ``trips`` must include
    the ``year`` and ``month`` columns.
    """
    grain = (
        when(grouping("taxi_type") == 1, "total")
        .when(grouping("month") == 1, "taxi_type")
        .otherwise("month")
    )
    return (
        trips.groupBy(*SLICE_COLUMNS)
        .agg(
            count("*").alias("row_count"),
            hll_sketch_agg(row_hash(TRIP_NATURAL_KEY), HLL_BUCKET_BITS).alias("sketch"),
        )
        .groupingSets([list(SLICE_COLUMNS), ["taxi_type"], []], *SLICE_COLUMNS)
        .agg(
            grain.alias("grain"),
            F.sum("row_count").alias("row_count"),
            hll_sketch_estimate(hll_union_agg("sketch")).alias("estimate"),
        )
        .withColumn("distinct_trips", least("estimate", "row_count"))
        .select("grain", *SLICE_COLUMNS, "row_count", "distinct_trips")
    )


def build_daily_route_sketches(trips: DataFrame) -> DataFrame:
    """Build one summary table row per pickup date, with a trip count and an HLL route sketch."""
    return (
        trips.dropna(subset=ROUTE_COLUMNS)
        .groupBy(pickup_date())
        .agg(
            count("*").alias("trips"),
            hll_sketch_agg(xxhash64(*ROUTE_COLUMNS), HLL_BUCKET_BITS).alias("routes"),
        )
    )


def estimate_active_routes(daily_sketches: DataFrame) -> DataFrame:
    """Estimate distinct routes per day and trailing week using only the daily sketches."""
    is_same_day = col("days_later") == 0
    return (
        daily_sketches.withColumn("days_later", explode(lit(list(range(WEEK_DAYS)))))
        .groupBy(date_add("pickup_date", "days_later").alias("pickup_date"))
        .agg(
            F.max(when(is_same_day, col("trips"))).alias("trips"),
            F.max(when(is_same_day, hll_sketch_estimate("routes"))).alias("routes_day"),
            hll_sketch_estimate(hll_union_agg("routes")).alias("routes_week"),
        )
        .dropna(subset="trips")
        .withColumn("routes_week", greatest("routes_week", "routes_day"))
    )


def find_heavy_hitter_routes(trips: DataFrame) -> DataFrame:
    """Find each taxi type's heavy-hitter routes using a bounded-memory top-k sketch."""
    # Fewer than k routes can reach the minimum share, so the top k includes all of them.
    k = lit(round(2 / HEAVY_HITTER_MIN_SHARE))
    route_key = concat_ws(">", *ROUTE_COLUMNS)
    top_routes = call_function("approx_top_k", route_key, k, lit(MAX_TRACKED_ROUTES))
    location_ids = split("item", ">").cast("array<long>")
    return (
        trips.dropna(subset=ROUTE_COLUMNS)
        .groupBy("taxi_type")
        .agg(count("*").alias("type_trips"), top_routes.alias("top"))
        .select("taxi_type", "type_trips", inline("top"))
        .where(col("count") >= HEAVY_HITTER_MIN_SHARE * col("type_trips"))
        .select(
            "taxi_type",
            *[
                location_ids[index].alias(name)
                for index, name in enumerate(ROUTE_COLUMNS)
            ],
            "type_trips",
            col("count").alias("estimated_trips"),
        )
    )
