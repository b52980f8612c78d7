"""Score trips for meter faults and overcharging.

Each check compares one trip metric with a peer group, such as the trips on the same route. The
baseline is the group's median and interquartile range, which are robust to outliers. A trip's score
is its largest robust z-score, and the check that produced it is reported as the reason, so that an
inspector knows what to look at.

Fares vary too much within a peer group to reveal a moderate overcharge. A separate one-sided check
therefore divides the fare by the fare a fitted tariff predicts for the trip's distance and duration.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    explode,
    greatest,
    inline,
    lit,
    log,
    struct,
    when,
)

from flagfall.functions.keys import row_hash
from flagfall.functions.numbers import clamp
from flagfall.functions.times import MINUTE, trip_micros
from flagfall.models.features import quantize, add_context_features
from flagfall.models.tariff import fit_tariffs
from flagfall.operators.lookups import join_lookup
from flagfall.operators.order_statistics import (
    add_cumulative_counts,
    discrete_percentile,
)
from flagfall.schemas import ROUTE_COLUMNS
from flagfall.session import break_codegen_stage
from flagfall.sources.scratch import materialize

# Trips with a robust z-score above this threshold are flagged.
ANOMALY_THRESHOLD = 6.0

# Minimum peer group size. A trip with fewer close peers falls back to its broad peer group.
MIN_PEERS = 12

# Metrics are log-scaled, so baselines are fitted on bins about 2% wide.
_QUANTIZATION_STEP = 0.02

# The tariff is fitted only on trips whose fare per mile and speed fall within these ranges.
_VALID_METER_CONDITION = (
    "fare_amount BETWEEN trip_distance AND 30 * trip_distance "
    "AND trip_duration_minutes BETWEEN 0.75 * trip_distance AND 30 * trip_distance"
)

# Metrics are clipped to this bound so that infinite and NaN amounts get a high but finite score.
_LIMIT = 20.0

_IQR_PER_STANDARD_DEVIATION = 1.349


@dataclass(frozen=True)
class AnomalyCheck:
    """A metric to check, and the grouping columns for its broad and close peer groups.

    The spread is floored at ``min_spread`` so that rounding differences on flat fares are not
    flagged as anomalies.
    """

    measure: str
    broad: tuple[str, ...]
    close: tuple[str, ...]
    min_spread: float = 0.12
    only_excess: bool = False

    def peer_groups(self) -> dict[str, Column]:
        return {
            "close": row_hash(self.broad + self.close),
            "broad": row_hash(self.broad),
        }


ANOMALY_CHECKS = {
    "distance_for_route": AnomalyCheck(
        "log_miles", ("pickup_borough", "dropoff_borough"), ROUTE_COLUMNS
    ),
    "duration_for_distance": AnomalyCheck(
        "log_minutes", ("length",), ("weekend", "hour")
    ),
    "fare_for_trip": AnomalyCheck(
        "log_fare", ("length",), ("rate_code_id", "time_taken")
    ),
    "overcharge": AnomalyCheck(
        "log_fare_per_tariff",
        ("rate_code_id",),
        ("length",),
        min_spread=0.05,
        only_excess=True,
    ),
    "surcharges": AnomalyCheck(
        "log_markup", ("price",), ("taxi_type", "pickup_service", "dropoff_service")
    ),
    "tip_for_fare": AnomalyCheck("log_tip_markup", ("payment_type",), ("price",)),
}


@dataclass(frozen=True)
class PeerBaselines:
    """Fitted baselines: ``tariff`` is the expected fare expression, and ``by_peers`` holds the
    median (``usual``) and robust standard deviation (``spread``) per check and peer group.
    """

    tariff: Column
    by_peers: DataFrame


def _median_tariff_fare(history: DataFrame) -> Column:
    """Return the expected fare at the median monthly rates, or null if no month has enough data."""
    monthly_tariffs = fit_tariffs(history.where(_VALID_METER_CONDITION))
    median_rates = monthly_tariffs.agg(
        *map(F.median, ("base_fare", "per_mile", "per_minute"))
    ).first()
    base_fare, per_mile, per_minute = (
        lit(rate).cast("double") for rate in median_rates
    )
    return (
        base_fare
        + per_mile * col("trip_distance")
        + per_minute * trip_micros() / MINUTE
    )


def _add_anomaly_features(
    trips: DataFrame, zones: DataFrame, expected_fare: Column
) -> DataFrame:
    def bounded_log(value: Column) -> Column:
        return when(value.isNotNull(), clamp(log(value), -_LIMIT, _LIMIT))

    fare = col("fare_amount")
    tip = col("tip_amount")
    metrics = {
        "log_miles": bounded_log(col("trip_distance")),
        "log_minutes": bounded_log(trip_micros() / MINUTE),
        "log_fare": bounded_log(fare),
        "log_fare_per_tariff": when(
            expected_fare > 0, bounded_log(fare / expected_fare)
        ),
        "log_markup": bounded_log((col("total_amount") - tip) / fare),
        "log_tip_markup": bounded_log(1 + tip / fare),
    }
    bins = {
        "length": quantize(col("log_miles"), 0.25),
        "time_taken": quantize(col("log_minutes"), 0.5),
        "price": quantize(col("log_fare"), 0.5),
    }
    return add_context_features(trips, zones).withColumns(metrics).withColumns(bins)


def fit_baselines(history: DataFrame, zones: DataFrame) -> PeerBaselines:
    """Fit peer group baselines on ``history``, which may itself contain anomalies."""
    expected_fare = _median_tariff_fare(history)
    observations = [
        struct(
            lit(name).alias("check"),
            *[
                group_key.alias(level)
                for level, group_key in check.peer_groups().items()
            ],
            quantize(col(check.measure), _QUANTIZATION_STEP).alias("value"),
        )
        for name, check in ANOMALY_CHECKS.items()
    ]
    histogram = (
        _add_anomaly_features(history, zones, expected_fare)
        .select(inline(array(*observations)))
        .dropna(subset="value")
        .groupBy("check", "close", "broad", "value")
        .count()
        .withColumn("peers", explode(array("close", "broad")))
        .groupBy("check", "peers", "value")
        .agg(F.sum("count").alias("count"))
    )
    q1, median, q3 = (
        discrete_percentile("value", quantile) for quantile in (0.25, 0.5, 0.75)
    )
    robust_stddev = (q3 - q1) / _IQR_PER_STANDARD_DEVIATION
    peer_stats = (
        add_cumulative_counts(histogram, ["check", "peers"], "value")
        .where(col("n") >= MIN_PEERS)
        .groupBy("check", "peers")
        .agg(median.alias("usual"), robust_stddev.alias("spread"))
    )
    return PeerBaselines(expected_fare, materialize(peer_stats, "norms"))


def score_trips(
    trips: DataFrame, zones: DataFrame, baselines: PeerBaselines
) -> DataFrame:
    """Add ``anomaly_score``, ``reason`` and ``is_anomaly``. A trip with no peer group scores 0."""
    scored = break_codegen_stage(_add_anomaly_features(trips, zones, baselines.tariff))
    baseline_counts = dict(baselines.by_peers.groupBy("check").count().collect())
    for name, check in ANOMALY_CHECKS.items():
        check_baselines = baselines.by_peers.where(col("check") == name)
        score_columns = []
        z_score = (col(check.measure) - col("usual")) / clamp(
            "spread", check.min_spread, _LIMIT
        )
        for level, group_key in check.peer_groups().items():
            score_columns.append(f"{name}_{level}")
            join_condition = group_key == col("peers")
            scored = (
                join_lookup(
                    scored,
                    check_baselines,
                    baseline_counts.get(name, 0),
                    join_condition,
                    col("pickup_datetime"),
                )
                .withColumn(
                    score_columns[-1], z_score if check.only_excess else F.abs(z_score)
                )
                .drop(*check_baselines.columns)
            )
        scored = scored.withColumn(name, coalesce(*score_columns, lit(0.0))).drop(
            *score_columns
        )
    score = col("anomaly_score")
    reason = coalesce(*[when(col(name) == score, name) for name in ANOMALY_CHECKS])
    return scored.withColumn("anomaly_score", greatest(*ANOMALY_CHECKS)).select(
        *trips.columns,
        score,
        when(score > 0, reason).alias("reason"),
        (score > ANOMALY_THRESHOLD).alias("is_anomaly"),
    )
