"""Bronze data quality checks, mostly per slice so that each finding maps to one monthly file."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    date_add,
    date_sub,
    datediff,
    every,
    isnull,
    lag,
    lit,
    month,
    when,
    year,
)
from pyspark.sql.types import DataType

from flagfall.functions.keys import null_safe_join_condition
from flagfall.functions.numbers import finite, is_finite, share_of_group_total, sum_if
from flagfall.functions.rules import is_trip, validity_rules
from flagfall.functions.times import HOUR, SECOND, pickup_date, trip_micros
from flagfall.plans.bronze_upkeep import (
    count_copies,
    filter_by_slices,
    get_distinct_slices,
)
from flagfall.plans.dimensions import with_zone_attributes
from flagfall.schemas import (
    BRONZE,
    DOUBLE,
    LONG,
    SLICE_COLUMNS,
    TRIP_FIELDS,
    TRIP_NATURAL_KEY,
)

# A trip is too fast above 100 miles per hour, and too long beyond six hours.
MIN_SECONDS_PER_MILE = 36
MAX_DURATION = 6 * HOUR


def detect_duplicate_loads(bronze: DataFrame) -> DataFrame:
    """Count duplicate rows per slice, flagging a slice as reloaded if every row is duplicated."""
    return (
        count_copies(bronze)
        .groupBy(*SLICE_COLUMNS)
        .agg(
            F.sum("copies").alias("row_count"),
            count("*").alias("distinct_rows"),
            F.sum(col("copies") - 1).alias("surplus_rows"),
            F.min("copies").alias("min_copies"),
            F.max("copies").alias("max_copies"),
        )
        .withColumn("reloaded", col("min_copies") >= 2)
    )


def diff_slice_versions(stored: DataFrame, incoming: DataFrame) -> DataFrame:
    """Count added, removed, changed and unchanged trips for the slices present in both inputs.

    A trip is unchanged only if both versions have the same rows and duplicate counts for it.
    """
    shared_slices = get_distinct_slices(
        filter_by_slices(stored, get_distinct_slices(incoming))
    )
    # Any other join would be pushed down below the path parsing and repeat it for every join key.
    reissued = incoming.alias("new").join(
        shared_slices.alias("shared"),
        null_safe_join_condition("new", "shared", SLICE_COLUMNS),
    )
    versions = (
        filter_by_slices(stored, shared_slices)
        .withColumn("is_new", lit(False))
        .unionByName(reissued.select("new.*", lit(True).alias("is_new")))
        .groupBy(*BRONZE.names)
        .agg(count_if(~col("is_new")).alias("stored"), count_if("is_new").alias("new"))
    )
    outcome = (
        when(F.sum("stored") == 0, "added")
        .when(F.sum("new") == 0, "removed")
        .when(every(col("stored") == col("new")), "unchanged")
        .otherwise("changed")
    )
    return (
        versions.groupBy(*SLICE_COLUMNS, *TRIP_NATURAL_KEY)
        .agg(
            outcome.alias("outcome"),
            F.sum("stored").alias("stored"),
            F.sum("new").alias("new"),
        )
        .groupBy(*SLICE_COLUMNS, "outcome")
        .agg(
            count("*").alias("trips"),
            F.sum("stored").alias("stored_rows"),
            F.sum("new").alias("new_rows"),
        )
    )


def _count_values(bronze: DataFrame, data_type: DataType) -> DataFrame:
    """Return the ``count`` of each ``value`` per slice and column of type ``data_type``."""
    column_names = [field.name for field in TRIP_FIELDS if field.dataType == data_type]
    unpivoted = bronze.unpivot(
        list(SLICE_COLUMNS), column_names, "column_name", "value"
    )
    return (
        unpivoted.groupBy(*unpivoted.columns)
        .count()
        .withColumn("value", col("value").cast(DOUBLE))
    )


def profile_columns(bronze: DataFrame) -> DataFrame:
    """Profile numeric columns per slice: null, non-finite and exact distinct counts, and range."""
    # Count integers separately, because large values lose precision when cast to double.
    integer_counts, double_counts = (
        _count_values(bronze, data_type) for data_type in (LONG, DOUBLE)
    )
    return (
        integer_counts.union(double_counts)
        .groupBy(*SLICE_COLUMNS, "column_name")
        .agg(
            F.sum("count").alias("row_count"),
            sum_if(col("value").isNull(), "count").alias("null_rows"),
            sum_if(~is_finite("value"), "count").alias("non_finite_rows"),
            count(finite("value")).alias("distinct_values"),
            F.min(finite("value")).alias("min_value"),
            F.max(finite("value")).alias("max_value"),
        )
    )


def compute_arrival_lag(bronze: DataFrame) -> DataFrame:
    """Count rows per slice by months since pickup, to reveal late data and bad timestamps."""
    day = col("pickup_date")
    # Use decimals so that an extreme year yields null instead of an overflow error.
    years_late = col("year").cast("decimal(20)") - year(day)
    months_late = (years_late * 12 + col("month") - month(day)).try_cast("long")
    return (
        bronze.groupBy(*SLICE_COLUMNS, pickup_date())
        .count()
        .groupBy(*SLICE_COLUMNS, months_late.alias("months_late"))
        .agg(F.sum("count").alias("row_count"), count(day).alias("pickup_days"))
        .withColumn("share", share_of_group_total("row_count", *SLICE_COLUMNS))
        .select(*SLICE_COLUMNS, "months_late", "row_count", "share", "pickup_days")
    )


def find_coverage_gaps(bronze: DataFrame) -> DataFrame:
    """Find date ranges with no data per taxi type, ignoring pickups outside their slice's month."""
    day = col("pickup_date")
    previous_day = lag(day).over(Window.partitionBy("taxi_type").orderBy(day))
    return (
        bronze.withColumn("pickup_date", pickup_date())
        .where((year(day) == col("year")) & (month(day) == col("month")))
        .select("taxi_type", day)
        .distinct()
        .select(
            "taxi_type",
            date_add(previous_day, 1).alias("gap_start"),
            date_sub(day, 1).alias("gap_end"),
            (datediff(day, previous_day) - 1).cast("long").alias("gap_days"),
        )
        .where(col("gap_days") > 0)
    )


def score_vendors(bronze: DataFrame, zones: DataFrame) -> DataFrame:
    """Count valid, incomplete and implausible records per meter vendor and month."""
    enriched = with_zone_attributes(
        bronze, zones, "pickup_location_id", origin="location_id"
    )
    enriched = with_zone_attributes(
        enriched, zones, "dropoff_location_id", destination="location_id"
    )
    # Null for invalid rows, which excludes them from the too_fast and too_long counts.
    duration = col("duration")
    too_fast = col("trip_distance") * MIN_SECONDS_PER_MILE > duration / SECOND
    return (
        enriched.withColumn("duration", when(is_trip(), trip_micros()))
        .groupBy("vendor_id", "year", "month")
        .agg(
            count("*").alias("row_count"),
            count_if(~validity_rules()["passengers"].eqNullSafe(True)).alias(
                "no_passengers"
            ),
            count_if(isnull("origin") | isnull("destination")).alias("unknown_zone"),
            count(duration).alias("valid_rows"),
            count_if(too_fast).alias("too_fast"),
            count_if(duration > MAX_DURATION).alias("too_long"),
        )
        .withColumn("valid_share", col("valid_rows") / col("row_count"))
    )
