"""Feature engineering helpers shared across models."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import log, rint, struct

from flagfall.functions.labels import is_weekend
from flagfall.functions.numbers import clamp
from flagfall.functions.times import hour_of, pickup_date
from flagfall.plans.dimensions import with_zone_attributes


def add_context_features(trips: DataFrame, zones: DataFrame) -> DataFrame:
    """Add the pickup ``hour`` and ``weekend`` flag, and each endpoint's borough and service zone."""
    for endpoint in ("pickup", "dropoff"):
        attributes = {
            f"{endpoint}_borough": "borough",
            f"{endpoint}_service": "service_zone",
        }
        trips = with_zone_attributes(
            trips, zones, f"{endpoint}_location_id", **attributes
        )
    return trips.withColumns(
        {"hour": hour_of("pickup_datetime"), "weekend": is_weekend(pickup_date())}
    )


def clipped_log(value: Column | str, low: float, high: float) -> Column:
    """Return the log of ``value`` after clipping it to [low, high] to limit the effect of outliers."""
    return log(clamp(value, low, high))


def quantize(value: Column, step: float) -> Column:
    """Round to the nearest multiple of ``step`` so that similar trips fall into the same bin."""
    return rint(value / step) * step


def category_key(*columns: Column | str) -> Column:
    """Combine columns into a categorical string key, treating null as a regular value."""
    return struct(*columns).cast("string")
