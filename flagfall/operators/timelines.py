"""Time-series operators that avoid range joins and large window partitions.

Timestamps are microseconds, as from :func:`flagfall.functions.times.to_micros`. Events are first
counted per key and timestamp, then each key's timeline is split into short segments that are
processed independently. No event pairs are generated, and hot keys are distributed like any other.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    explode,
    greatest,
    inline,
    lag,
    least,
    lit,
    sequence,
    struct,
    when,
    zeroifnull,
)

from flagfall.functions.times import DAY, HOUR, MINUTE, period_index

# Events near a segment boundary are also replicated into the adjacent segments.
_SEGMENT_LENGTH = 2 * HOUR


def _sum_before(value_col: str, keys: Sequence[str]) -> Column:
    preceding = (
        Window.partitionBy(*keys)
        .orderBy("at")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    return zeroifnull(F.sum(value_col).over(preceding))


def _merge_segments(segments: DataFrame, keys: Sequence[str], length: int) -> DataFrame:
    """Merge segments into longer ones. Each stores its ``net`` change and its ``peak`` relative
    to its starting level, so merging does not depend on segments outside the period."""
    group_keys = [*keys, "period"]
    earliest_peak = F.min(
        when(col("peak").isNotNull(), struct(-col("peak"), "peak_at"))
    )
    return (
        segments.withColumn("period", period_index("at", length))
        .withColumn("peak", col("peak") + _sum_before("net", group_keys))
        .groupBy(*group_keys)
        .agg(
            F.min("at").alias("at"),
            F.sum("net").alias("net"),
            F.max("peak").alias("peak"),
            earliest_peak["peak_at"].alias("peak_at"),
        )
    )


def compute_daily_peak_concurrency(
    intervals: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Compute peak concurrency per key and day, measured at each ``[start, end)`` interval's start.

    Returns the keys, ``peak``, and ``peak_at``, the first timestamp of the day that reaches it.
    """
    endpoints = array(
        struct(col("start").alias("at"), lit(1).alias("step")),
        struct(col("end").alias("at"), lit(-1).alias("step")),
    )
    segments = (
        intervals.select(*keys, inline(endpoints))
        .groupBy(*keys, "at")
        .agg(
            F.sum("step").alias("net"),
            when(F.max("step") > 0, F.sum("step")).alias("peak"),
        )
        .withColumn("peak_at", col("at"))
    )
    for length in (MINUTE, DAY):
        segments = _merge_segments(segments, keys, length)
    return (
        segments.withColumn("peak", col("peak") + _sum_before("net", keys))
        .where(col("peak").isNotNull())
        .select(*keys, "peak", "peak_at")
    )


def asof_join_forward(
    events: DataFrame, keys: Sequence[str], tolerance: int
) -> DataFrame:
    """Run a forward as-of self-join on events with the timestamp column ``at``.

    Events with ``is_target`` false match the next strictly later event with ``is_target`` true.
    Returns, per key and timestamp, the non-target event count (``waiting``) and the time until
    their match (``wait``), which is null if it would exceed ``tolerance``.
    """
    at = col("at")
    is_target = col("is_target")
    wait = col("wait")
    event_segment = period_index(at, _SEGMENT_LENGTH)
    first_segment = period_index(
        when(is_target, at - tolerance).otherwise(at), _SEGMENT_LENGTH
    )
    # Sort descending: Spark updates a growing frame incrementally but recomputes a shrinking one.
    descending_window = Window.partitionBy(*keys, "stretch").orderBy(at.desc())
    lookahead_frame = descending_window.rowsBetween(Window.unboundedPreceding, -1)
    return (
        events.groupBy(*keys, at)
        .agg(count_if(~is_target).alias("waiting"), F.max(is_target).alias("is_target"))
        .withColumn("stretch", explode(sequence(first_segment, event_segment)))
        .withColumn("wait", F.min(when(is_target, at)).over(lookahead_frame) - at)
        .where((col("stretch") == event_segment) & (col("waiting") > 0))
        .select(*keys, at, "waiting", when(wait <= tolerance, wait).alias("wait"))
    )


def count_neighbours(events: DataFrame, keys: Sequence[str], radius: int) -> DataFrame:
    """Count ``events`` per key and timestamp, and each event's ``neighbours`` within ``radius``.

    Neighbours include other events at the same timestamp but exclude the event itself.
    """
    first_segment, last_segment = (
        period_index(col("at") + shift, _SEGMENT_LENGTH) for shift in (-radius, radius)
    )

    def count_events_up_to(offset: int) -> Column:
        window = Window.partitionBy(*keys, "stretch").orderBy("at")
        frame = window.rangeBetween(Window.unboundedPreceding, offset)
        return zeroifnull(F.sum("events").over(frame))

    return (
        events.groupBy(*keys, "at")
        .agg(count("*").alias("events"))
        .withColumn("stretch", explode(sequence(first_segment, last_segment)))
        .withColumn(
            "neighbours",
            count_events_up_to(radius) - count_events_up_to(-radius - 1) - 1,
        )
        .where(col("stretch") == period_index("at", _SEGMENT_LENGTH))
        .drop("stretch")
    )


def split_into_periods(intervals: DataFrame, length: int) -> DataFrame:
    """Explode each interval ``[start, end)`` into one row per period of ``length`` it overlaps.

    Adds ``period_start`` and ``overlap``. The caller must bound the intervals' length.
    """
    periods = sequence(
        period_index("start", length), period_index(col("end") - 1, length)
    )
    period_start = col("period_start")
    return (
        intervals.withColumn("period", explode(periods))
        .withColumn("period_start", col("period") * length)
        .withColumn(
            "overlap",
            least("end", period_start + length) - greatest("start", period_start),
        )
        .drop("period")
    )


def sessionize_bursts(
    bursts: DataFrame, keys: Sequence[str], max_gap: int
) -> DataFrame:
    """Merge bursts of events that are at most ``max_gap`` apart into sessions.

    Bursts and sessions both have ``first`` and ``last`` timestamps and an ``events`` count.
    A key's bursts must not overlap, and their number should be bounded by the date range.
    """
    window = Window.partitionBy(*keys).orderBy("first")
    is_new_session = col("first") - lag("last").over(window) > max_gap
    return (
        bursts.withColumn("opens", is_new_session)
        .withColumn("session", count_if("opens").over(window))
        .groupBy(*keys, "session")
        .agg(
            F.min("first").alias("first"),
            F.max("last").alias("last"),
            F.sum("events").alias("events"),
        )
        .drop("session")
    )
