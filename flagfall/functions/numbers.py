"""Numeric helpers that handle the NaN, infinite and out-of-range values in taximeter data.

Spark orders NaN above every number, so ``NaN > 0`` is true. A single NaN also makes a sum NaN.
"""

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    greatest,
    isnan,
    least,
    lit,
    when,
    zeroifnull,
)


def as_column(value: Column | str) -> Column:
    """Coerce a column or column name to a ``Column``, as built-in Spark functions do."""
    return col(value) if isinstance(value, str) else value


def is_finite(value: Column | str) -> Column:
    """Check whether a value is neither NaN nor infinite. Returns null for null input."""
    return F.abs(value) < math.inf


def is_positive(value: Column | str) -> Column:
    """Check whether a value is greater than zero, excluding NaN but including infinity."""
    return (as_column(value) > 0) & ~isnan(value)


def finite(value: Column | str) -> Column:
    """Replace NaN and infinite values with null."""
    return when(is_finite(value), as_column(value))


def finite_sum(value: Column | str) -> Column:
    """Return the sum of the finite values, or null if there are none."""
    return F.sum(finite(value))


def finite_avg(value: Column | str) -> Column:
    """Return the mean of the finite values, or null if there are none."""
    return avg(finite(value))


def sum_if(condition: Column, value: Column | str) -> Column:
    """Return the sum over rows matching ``condition``, or 0 if none match."""
    return zeroifnull(F.sum(when(condition, as_column(value))))


def clamp(value: Column | str, low: float, high: float) -> Column:
    """Clamp a value to ``[low, high]``. NaN becomes ``high`` and null becomes ``low``."""
    return least(greatest(value, lit(low)), lit(high))


def truncate_to_long(value: Column) -> Column:
    """Truncate a double toward zero. Returns null if it is NaN or overflows a 64-bit long."""
    # The cast alone would saturate 2**63 to the maximum long instead of returning null.
    return when(value < 2.0**63, value.try_cast("long"))


def share_of_group_total(value: str, *group_keys: str) -> Column:
    """Return each row's share of the total per ``group_keys``. Intended for pre-aggregated rows."""
    return col(value) / F.sum(value).over(Window.partitionBy(*group_keys))


def collect_scalar(df: DataFrame, agg_expr: Column) -> float:
    """Collect one numeric aggregate over all rows to the driver, returning 0 if it is null."""
    return df.agg(agg_expr).first()[0] or 0
