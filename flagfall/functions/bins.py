"""Fixed dashboard bins for trip duration, distance, fare and tip."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, when

from flagfall.functions.reuse import reusable

# Bin column -> (source column, inclusive bounds of the middle bin, labels in ascending order).
_THREE_WAY_BINS = {
    "trip_duration_bin": (
        "trip_duration_minutes",
        (10, 30),
        ("short", "medium", "long"),
    ),
    "distance_bin": ("trip_distance", (2, 5), ("0-2 miles", "2-5 miles", "5+ miles")),
    "fare_amount_bin": ("fare_amount", (10, 30), ("low", "medium", "high")),
}

# Tip label -> inclusive bounds. Any other value, including null, falls into the default bin.
_TIP_BINS = {"no tip": (0.0, 0.0), "low": (0.01, 2.0), "standard": (2.01, 5.0)}
_DEFAULT_TIP_BIN = "generous"

BIN_COLUMNS = (*_THREE_WAY_BINS, "tip_amount_bin")


def _three_way_bin(
    column: str, bounds: tuple[int, int], labels: tuple[str, str, str]
) -> Column:
    (low, high), (below, within, above) = bounds, labels
    return (
        when(col(column) < low, below)
        .when(col(column) <= high, within)
        .otherwise(above)
    )


def _tip_bin() -> Column:
    tip = col("tip_amount")
    cases = [when(tip.between(*bounds), label) for label, bounds in _TIP_BINS.items()]
    return coalesce(*cases, lit(_DEFAULT_TIP_BIN))


@reusable
def trip_bins() -> tuple[Column, ...]:
    """Return the four bin columns for a silver or fact row, named as in ``BIN_COLUMNS``."""
    three_way_bins = [
        _three_way_bin(*spec).alias(name) for name, spec in _THREE_WAY_BINS.items()
    ]
    return (*three_way_bins, _tip_bin().alias("tip_amount_bin"))


def tip_ratio() -> Column:
    """Return the tip-to-fare ratio rounded to two decimals, or null if the fare is not positive."""
    tip = col("tip_amount")
    fare = col("fare_amount")
    return when(fare > 0, F.round(tip / fare * 100) / 100)
