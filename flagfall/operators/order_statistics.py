"""Exact percentiles from histograms.

Spark's exact ``percentile`` collects a group's values in one task. Here rows are first counted per
value, which allows map-side aggregation, and ranks are derived from the cumulative count. The
functions take a histogram: ``keys``, a value column and the value's ``count``.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import ceil, col, floor, log1p, when, zeroifnull

# Adjacent bands differ by under 2%, and fewer than 50,000 bands cover all positive doubles.
_BANDS_PER_LOG_UNIT = 64


def _count_below(keys: Sequence[str], value_col: str) -> Column:
    preceding = (
        Window.partitionBy(*keys)
        .orderBy(value_col)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    return zeroifnull(F.sum("count").over(preceding))


def add_cumulative_counts(
    histogram: DataFrame, keys: Sequence[str], value_col: str
) -> DataFrame:
    """Add ``below``, the group's count of rows with a smaller value, and ``n``, its total count.

    One task processes all distinct values of a group, so use this for discrete values like minutes.
    """
    group_size = F.sum("count").over(Window.partitionBy(*keys))
    return histogram.withColumns(
        {"below": _count_below(keys, value_col), "n": group_size}
    )


def add_banded_cumulative_counts(
    histogram: DataFrame, keys: Sequence[str], value_col: str
) -> DataFrame:
    """Like :func:`add_cumulative_counts`, for high-cardinality, finite, non-negative values.

    Each group is split into narrow value bands, which are ranked independently and then offset by
    the row count of the lower bands. The keys must not be null.
    """
    banded = histogram.withColumn("band", floor(log1p(value_col) * _BANDS_PER_LOG_UNIT))
    band_keys = [*keys, "band"]
    bands = add_cumulative_counts(
        banded.groupBy(*band_keys).agg(F.sum("count").alias("count")), keys, "band"
    )
    offsets = bands.select(*band_keys, col("below").alias("offset"), "n")
    return (
        banded.withColumn("below", _count_below(band_keys, value_col))
        .join(offsets, band_keys)
        .withColumn("below", col("below") + col("offset"))
        .drop("band", "offset")
    )


def value_at(value_col: str, rank: Column) -> Column:
    """Aggregate a cumulative histogram to the value at the 1-based ascending ``rank``."""
    return F.max(when(col("below") < rank, col(value_col)))


def discrete_percentile(value_col: str, fraction: float) -> Column:
    """Aggregate a cumulative histogram to the value at rank ``ceil(fraction * n)``."""
    return value_at(value_col, ceil(col("n") * fraction))


def interpolated_percentile(value_col: str, fraction: float) -> Column:
    """Aggregate a cumulative histogram to a linearly interpolated percentile."""
    position = (col("n") - 1) * fraction
    low = value_at(value_col, floor(position) + 1)
    high = value_at(value_col, ceil(position) + 1)
    return low + (high - low) * F.max(position - floor(position))
