"""Wall-clock arithmetic on ``timestamp_ntz`` that is independent of the session time zone.

``timestampdiff``, ``date_trunc`` and ``date_format`` first convert their input to the session time
zone, which shifts times that fall into a daylight-saving gap. These expressions avoid that.
"""

from pyspark.sql import Column
from pyspark.sql.functions import call_function, col, expr, get, hour, lit, pmod, trunc

from flagfall.functions.numbers import as_column
from flagfall.functions.reuse import reusable

# Durations in microseconds.
SECOND = 1_000_000
MINUTE = 60 * SECOND
HOUR = 60 * MINUTE
DAY = 24 * HOUR

WEEKDAY_NAMES = (
    "Monday",
    "Tuesday",
    "Wednesday",
    "Thursday",
    "Friday",
    "Saturday",
    "Sunday",
)

_EPOCH = "TIMESTAMP_NTZ '1970-01-01 00:00:00'"
_MICROSECOND = "INTERVAL '0.000001' SECOND"


def micros_between(start: Column | str, end: Column | str) -> Column:
    """Return the number of microseconds from ``start`` to ``end``."""
    return call_function("div", as_column(end) - as_column(start), expr(_MICROSECOND))


def to_micros(timestamp: Column | str) -> Column:
    """Convert a timestamp to microseconds since the epoch, 1970-01-01 00:00."""
    return micros_between(expr(_EPOCH), timestamp)


def from_micros(micros: Column | str) -> Column:
    """Convert epoch microseconds to a timestamp. The inverse of :func:`to_micros`."""
    return expr(_EPOCH) + expr(_MICROSECOND) * as_column(micros)


def period_index(micros: Column | str, period_micros: int) -> Column:
    """Floor-divide epoch microseconds by ``period_micros``. The index is negative before 1970."""
    return call_function(
        "div", as_column(micros) - pmod(micros, lit(period_micros)), lit(period_micros)
    )


def weekday_name(weekday: Column | str) -> Column:
    """Return the English name of a weekday number, where 0 is Monday."""
    return get(lit(list(WEEKDAY_NAMES)), as_column(weekday).cast("int"))


@reusable
def trip_micros() -> Column:
    """Return the trip duration in microseconds."""
    return micros_between("pickup_datetime", "dropoff_datetime")


@reusable
def trip_minutes() -> Column:
    """Return the trip duration truncated to whole minutes: 119 seconds gives 1."""
    return call_function("div", trip_micros(), lit(MINUTE)).cast("double")


@reusable
def pickup_date() -> Column:
    """Return the calendar date of the pickup."""
    return col("pickup_datetime").cast("date").alias("pickup_date")


def pickup_month() -> Column:
    """Return the first day of the pickup month."""
    return trunc(pickup_date(), "month").alias("pickup_month")


def hour_of(timestamp: str) -> Column:
    """Return the hour of day, from 0 to 23."""
    return hour(timestamp).cast("long").alias("hour")
