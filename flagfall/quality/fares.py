"""Data quality checks for trip fares."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    col,
    collect_list,
    count_if,
    least,
    lit,
    map_from_entries,
    map_values,
    map_zip_with,
    struct,
    try_subtract,
    when,
    zeroifnull,
)

from flagfall.functions.bins import BIN_COLUMNS, trip_bins
from flagfall.functions.numbers import is_finite
from flagfall.functions.rules import REVERSAL_JOIN_KEYS, is_charge, is_reversal
from flagfall.functions.times import pickup_month
from flagfall.operators.order_statistics import (
    add_banded_cumulative_counts,
    discrete_percentile,
)
from flagfall.schemas import ROUTE_COLUMNS, SLICE_COLUMNS
from flagfall.sources.scratch import materialize

# Minimum sample size for a route's quartiles to be meaningful.
MIN_ROUTE_TRIPS = 20

# A fare is an outlier if it is more than this many interquartile ranges below Q1 or above Q3.
IQR_MULTIPLIER = 3


def compute_net_fares(bronze: DataFrame) -> DataFrame:
    """Compute gross fares and fares net of refunds per taxi type and month.

    Silver drops a refund but keeps the trip it cancels, and so overstates fares. Each refund
    cancels one charge of the same amount. Counting both per key matches them without a join.
    """
    fare = col("fare")
    charges = col("charges")
    reversals = col("reversals")
    cancelled = least(charges, reversals)
    return (
        bronze.where(is_charge() | is_reversal())
        .groupBy(*REVERSAL_JOIN_KEYS, F.abs("fare_amount").alias("fare"))
        .agg(
            count_if(col("fare_amount") > 0).alias("charges"),
            count_if(col("fare_amount") < 0).alias("reversals"),
        )
        .groupBy("taxi_type", pickup_month())
        .agg(
            F.sum(charges).alias("charges"),
            F.sum(reversals).alias("reversals"),
            F.sum(cancelled).alias("cancelled"),
            F.sum(fare * charges).alias("gross_fare"),
            F.sum(fare * (charges - cancelled)).alias("net_fare"),
        )
    )


def find_fare_outliers(trips: DataFrame) -> DataFrame:
    """Return trips whose fare is an IQR outlier, using exact quartiles per route."""
    fare = col("fare_amount")
    q1 = col("q1")
    q3 = col("q3")
    eligible_trips = trips.where(is_finite(fare)).dropna(subset=ROUTE_COLUMNS)
    quartiles = (
        add_banded_cumulative_counts(
            eligible_trips.groupBy(*ROUTE_COLUMNS, fare).count(),
            ROUTE_COLUMNS,
            "fare_amount",
        )
        .where(col("n") >= MIN_ROUTE_TRIPS)
        .groupBy(*ROUTE_COLUMNS)
        .agg(
            discrete_percentile("fare_amount", 0.25).alias("q1"),
            discrete_percentile("fare_amount", 0.75).alias("q3"),
        )
    )
    margin = IQR_MULTIPLIER * (q3 - q1)
    side = when(fare > q3 + margin, "high").when(fare < q1 - margin, "low")
    # Materialize the quartiles so Spark knows their size before deciding to shuffle the trips.
    return (
        eligible_trips.join(
            materialize(quartiles, "route-quartiles"), list(ROUTE_COLUMNS)
        )
        .select(
            *ROUTE_COLUMNS,
            "vendor_id",
            "pickup_datetime",
            fare,
            q1,
            q3,
            side.alias("side"),
        )
        .dropna(subset="side")
    )


def compute_bin_drift(trips: DataFrame) -> DataFrame:
    """Compute the month-over-month drift of each slice's bin distribution, from 0 to 1.

    Drift is the total variation distance. ``trips`` must have ``year`` and ``month`` columns.
    """
    distributions = materialize(
        trips.groupBy(*SLICE_COLUMNS, *trip_bins())
        .count()
        .unpivot([*SLICE_COLUMNS, "count"], list(BIN_COLUMNS), "measure_name", "bin")
        .groupBy(*SLICE_COLUMNS, "measure_name", "bin")
        .agg(F.sum("count").alias("count"))
        .groupBy(*SLICE_COLUMNS, "measure_name")
        .agg(
            F.sum("count").alias("trips"),
            map_from_entries(collect_list(struct("bin", "count"))).alias("mix"),
        ),
        "bin-mixes",
    )
    year, month = col("year"), col("month")
    previous_month_columns = {
        "previous_year": when(month == 1, try_subtract(year, lit(1))).otherwise(year),
        "previous_month": when(month == 1, 12).otherwise(try_subtract(month, lit(1))),
    }
    previous_distributions = distributions.withColumnsRenamed(
        {name: f"previous_{name}" for name in ("year", "month", "trips", "mix")}
    )
    share_diffs = map_zip_with(
        "mix",
        "previous_mix",
        lambda _, current_count, previous_count: F.abs(
            zeroifnull(current_count) / col("trips")
            - zeroifnull(previous_count) / col("previous_trips")
        ),
    )
    drift = (
        aggregate(map_values(share_diffs), lit(0.0), lambda acc, diff: acc + diff) / 2
    )
    return (
        distributions.withColumns(previous_month_columns)
        .join(
            previous_distributions,
            ["taxi_type", *previous_month_columns, "measure_name"],
        )
        .select(
            *SLICE_COLUMNS,
            "measure_name",
            "trips",
            "previous_trips",
            drift.alias("drift"),
        )
    )
