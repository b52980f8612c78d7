"""Repartition rows by day before a write, splitting large days across tasks.

Each day is split into ``ceil(rows / BUCKET_ROWS)`` buckets. This uses row counts rather than
Spark's size-based splitting, because millions of duplicate rows compress to almost nothing.
"""

import math
from enum import Enum, auto

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    count,
    lit,
    map_from_arrays,
    monotonically_increasing_id,
    pmod,
    spark_partition_id,
    try_element_at,
)

from flagfall.functions.keys import row_hash

BUCKET_ROWS = 1_000_000

# Keeps query plans small. Beyond this cap, Spark's maximum split size bounds each task.
_MAX_SCANS = 32


class RepartitionMode(Enum):
    """How to repartition rows before a write partitioned by day."""

    # Count the rows of each day, then shuffle.
    BY_ROWS = auto()
    # Shuffle without counting. For duplicate-free data, whose byte size reflects its row count.
    BY_BYTES = auto()
    # Skip the shuffle. For rows derived one-to-one from data that is already repartitioned.
    NEVER = auto()


def get_bucket_count(row_count: Column) -> Column:
    """Return the number of buckets, and therefore files, for a day with ``row_count`` rows."""
    return ceil(row_count / BUCKET_ROWS)


def get_scan_count(row_count: int, num_cores: int) -> int:
    """Return the number of scans needed to read ``row_count`` rows at one bucket per core."""
    return min(max(math.ceil(row_count / (num_cores * BUCKET_ROWS)), 1), _MAX_SCANS)


def _get_multi_bucket_days(rows: DataFrame, day: Column) -> dict[int, int]:
    """Map day hash to bucket count for multi-bucket days. Collects at most one row per day."""
    bucket_counts = rows.groupBy(F.hash(day)).agg(
        get_bucket_count(count("*")).alias("buckets")
    )
    return dict(bucket_counts.where("buckets > 1").collect())


def regrouped(
    rows: DataFrame, day: Column, how: RepartitionMode = RepartitionMode.BY_ROWS
) -> DataFrame:
    """Repartition ``rows`` so that each bucket of each ``day`` is processed by one task.

    Write the result rather than cache it: in a cached plan, Spark may leave large days unsplit.
    """
    if how is RepartitionMode.NEVER:
        return rows
    keys = {"_day": day}
    if how is RepartitionMode.BY_ROWS and (
        buckets_by_day := _get_multi_bucket_days(rows, day)
    ):
        bucket_counts = map_from_arrays(
            lit(list(buckets_by_day)), lit(list(buckets_by_day.values()))
        )
        # Duplicates differ only by position. Sorting first keeps positions deterministic across
        # task retries; otherwise a retry could drop some rows and duplicate others.
        rows = rows.sortWithinPartitions(row_hash(rows.columns))
        round_robin_index = monotonically_increasing_id() + F.hash(spark_partition_id())
        keys["_bucket"] = pmod(
            round_robin_index, try_element_at(bucket_counts, F.hash(day))
        )
    return rows.withColumns(keys).hint("rebalance", *keys).drop(*keys)
