"""Strict parsing of numbers and timestamps from strings.

Spark's casts are too permissive for a warehouse: they parse ``12d`` as a number and ``2023`` as a
timestamp. A string is therefore cast only if it matches an accepted format, and is null otherwise.
Leading and trailing ASCII whitespace is ignored.
"""

import math

from pyspark.sql import Column
from pyspark.sql.functions import lit, replace, when

# Possessive quantifiers keep matching linear-time and avoid stack overflows on long input.
_DIGITS_PATTERN = r"\d++(?:_\d++)*+"
_DECIMAL_PATTERN = rf"(?:{_DIGITS_PATTERN}(?:\.(?:{_DIGITS_PATTERN})?)?|\.{_DIGITS_PATTERN})(?:e[+-]?{_DIGITS_PATTERN})?"
_NUMBER_PATTERN = rf"(?i)[+-]?(?:{_DECIMAL_PATTERN}|inf|infinity)"
_NAN_PATTERN = r"(?i)[+-]?nan"
_TIMESTAMP_PATTERN = r"(?!0000)\d{4}-\d\d-\d\d(?:[ T]\d\d:\d\d:\d\d(?:\.\d{1,6})?)?"


def _matches_pattern(text: Column, pattern: str) -> Column:
    return text.rlike(rf"\A\s*+(?:{pattern})\s*+\z")


def parse_number(text: Column) -> Column:
    """Parse a decimal (``1.5``, ``1e3``, ``1_000``), ``nan``, ``inf`` or ``infinity`` as a double."""
    number = replace(text, lit("_")).try_cast("double")
    return when(_matches_pattern(text, _NUMBER_PATTERN), number).when(
        _matches_pattern(text, _NAN_PATTERN), math.nan
    )


def parse_timestamp(text: Column) -> Column:
    """Parse a valid ``yyyy-MM-dd`` date, with an optional time of day, as a timestamp."""
    return when(
        _matches_pattern(text, _TIMESTAMP_PATTERN), text.try_cast("timestamp_ntz")
    )
