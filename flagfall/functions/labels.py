"""Labels for taximeter codes, times of day and day categories."""

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    lit,
    map_from_arrays,
    try_element_at,
    weekday,
    when,
    zeroifnull,
)

from flagfall.functions.numbers import as_column

# Payment type code -> label.
PAYMENT_METHODS = {
    0: "Unknown",
    1: "Credit card",
    2: "Cash",
    3: "No charge",
    4: "Dispute",
    5: "Unknown",
    6: "Voided trip",
}

# Rate code -> label.
RATE_TYPES = {
    0: "Unknown",
    1: "Standard rate",
    2: "JFK",
    3: "Newark",
    4: "Nassau or Westchester",
    5: "Negotiated fare",
    6: "Group ride",
}

# Taxi type id -> label.
TAXI_TYPES = {1: "Green Taxi", 2: "Yellow Taxi"}

# Time-of-day label -> hours.
DAY_PARTS = {
    "Midnight": range(0, 5),
    "Morning": range(5, 12),
    "Afternoon": range(12, 17),
    "Evening": range(17, 21),
    "Night": range(21, 24),
}

CARD_PAYMENT = 1
STANDARD_RATE = 1
STREET_HAIL = 1
DISPATCH = 2


def _lookup_name(code: Column | str, labels: Mapping[int, str]) -> Column:
    lookup = map_from_arrays(
        lit(list(labels)).cast("array<long>"), lit(list(labels.values()))
    )
    return try_element_at(lookup, as_column(code))


def _code_label(code: Column | str, labels: Mapping[int, str]) -> Column:
    return coalesce(_lookup_name(zeroifnull(code), labels), lit("Other"))


def payment_method(code: Column | str) -> Column:
    """Map a payment type to its label: ``Unknown`` for null, ``Other`` for an unmapped code."""
    return _code_label(code, PAYMENT_METHODS)


def rate_type(code: Column | str) -> Column:
    """Map a rate code to its label: ``Unknown`` for null, ``Other`` for an unmapped code."""
    return _code_label(code, RATE_TYPES)


def taxi_type_name(taxi_type_id: Column | str) -> Column:
    """Map a taxi type id to its label."""
    return _lookup_name(taxi_type_id, TAXI_TYPES)


def time_of_day(hour: Column | str) -> Column:
    """Map an hour from 0 to 23 to its time-of-day label."""
    return _lookup_name(
        hour, {h: label for label, hours in DAY_PARTS.items() for h in hours}
    )


def is_weekend(date: Column | str) -> Column:
    """Check whether a date is a Saturday or a Sunday."""
    return weekday(date) >= 5


def day_category(date: Column | str) -> Column:
    """Label a date as ``Weekend`` or ``Weekday``."""
    return when(is_weekend(date), "Weekend").otherwise("Weekday")
