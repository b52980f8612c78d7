"""Trip keys, row hashes and null-safe join conditions."""

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, concat_ws, isnull, lit, md5, xxhash64

from flagfall.functions.numbers import as_column, truncate_to_long
from flagfall.functions.reuse import reusable
from flagfall.schemas import TRIP_NATURAL_KEY

# Placeholder for nulls in a surrogate key. Stored trip ids depend on this value.
NULL_KEY_PART = "_dbt_utils_surrogate_key_null_"


def surrogate_key(*parts: Column | str) -> Column:
    """Return the hex MD5 digest of the parts, cast to strings and joined by ``-``."""
    string_parts = [
        coalesce(as_column(part).cast("string"), lit(NULL_KEY_PART)) for part in parts
    ]
    return md5(concat_ws("-", *string_parts))


@reusable
def trip_key_parts() -> tuple[Column, ...]:
    """Return the natural key columns. Rows match on these if and only if their trip ids match.

    The total is converted to integer cents because engines format doubles as strings differently.
    """
    cents = truncate_to_long(F.round(col("total_amount") * 100))
    return tuple(
        cents if name == "total_amount" else col(name) for name in TRIP_NATURAL_KEY
    )


@reusable
def trip_id() -> Column:
    """Return the surrogate key of a trip."""
    return surrogate_key(*trip_key_parts())


def row_hash(columns: Iterable[str]) -> Column:
    """Return a null-aware 64-bit hash; plain ``xxhash64`` conflates ``(null, 5)`` and ``(5, null)``."""
    return xxhash64(*[part for name in columns for part in (isnull(name), col(name))])


def null_safe_join_condition(
    left_alias: str, right_alias: str, join_keys: Iterable[str]
) -> list[Column]:
    """Build a join condition between two aliased DataFrames that treats nulls as equal."""
    return [
        col(f"{left_alias}.{key}").eqNullSafe(col(f"{right_alias}.{key}"))
        for key in join_keys
    ]
