"""Business rules that classify bronze rows as trips, charges and refunds."""

import operator
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from flagfall.functions.numbers import is_finite, is_positive
from flagfall.functions.reuse import reusable
from flagfall.functions.times import HOUR, MINUTE, trip_micros
from flagfall.schemas import ROUTE_COLUMNS

# Join keys that match a reversal to the charge it cancels.
REVERSAL_JOIN_KEYS = (
    "taxi_type",
    "vendor_id",
    "pickup_datetime",
    "dropoff_datetime",
    *ROUTE_COLUMNS,
)

MAX_PLAUSIBLE_MILES = 100
MAX_PLAUSIBLE_DURATION = 3 * HOUR


def validity_rules() -> dict[str, Column]:
    """Return the named checks a bronze row must pass to reach silver. A null result is a failure."""
    return {
        "passengers": col("passenger_count") > 0,
        "fare": is_positive("fare_amount"),
        "distance": is_positive("trip_distance"),
        "interval": col("dropoff_datetime") > col("pickup_datetime"),
    }


@reusable
def is_trip() -> Column:
    """Check whether a bronze row passes all validity rules."""
    return reduce(operator.and_, validity_rules().values())


@reusable
def is_charge() -> Column:
    """Check whether a row is a refundable charge: a valid trip with a finite fare."""
    return is_trip() & is_finite("fare_amount")


@reusable
def is_reversal() -> Column:
    """Check whether a row is a refund: a trip record reissued with a negative fare."""
    fare = col("fare_amount")
    return (fare < 0) & is_finite(fare) & col("pickup_datetime").isNotNull()


def is_valid_for_speed() -> Column:
    """Check whether a trip's distance and duration are plausible enough to compute its speed."""
    is_plausible_distance = col("trip_distance") <= MAX_PLAUSIBLE_MILES
    return is_plausible_distance & trip_micros().between(MINUTE, MAX_PLAUSIBLE_DURATION)


def mean_speed() -> Column:
    """Return the mean speed of a group of trips in mph: total distance over total duration."""
    return F.sum("trip_distance") / F.sum(trip_micros() / HOUR)
