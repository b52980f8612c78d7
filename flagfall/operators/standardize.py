"""Standardize raw rows of any schema to the bronze schema.

This takes two steps. *Alignment* maps a raw column to each bronze column and casts it to double or
timestamp; it depends on the source schema. *Conversion* truncates integers and flags the rows to
drop; it is the same for every source, so tables, streams and files share it.
"""

import math
from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    isnull,
    lit,
    map_from_arrays,
    struct,
    unix_micros,
    when,
)
from pyspark.sql.types import (
    BooleanType,
    DataType,
    DateType,
    MapType,
    NumericType,
    StructField,
    TimestampNTZType,
    TimestampType,
)

from flagfall.functions.numbers import truncate_to_long
from flagfall.functions.parsing import parse_number, parse_timestamp
from flagfall.functions.paths import has_slice, with_partition_columns
from flagfall.functions.reuse import reusable
from flagfall.functions.times import from_micros
from flagfall.schemas import (
    BRONZE,
    DOUBLE,
    SOURCE_TO_BRONZE_COLUMNS,
    LONG,
    SLICE_COLUMNS,
    STRING,
    TIMESTAMP,
    TRIP_FIELDS,
    build_schema,
)

INTEGER_FIELDS = tuple(field.name for field in TRIP_FIELDS if field.dataType == LONG)
TIME_FIELDS = tuple(field.name for field in TRIP_FIELDS if field.dataType == TIMESTAMP)

# Maps each field to the aligned column holding its raw string, if the source provided it as text.
TEXT_COLUMNS = {field: f"{field}_text" for field in TRIP_FIELDS.names}

ALIGNED_FIELDS = build_schema(
    **{
        field: TIMESTAMP if field in TIME_FIELDS else DOUBLE
        for field in TRIP_FIELDS.names
    },
    **dict.fromkeys(TEXT_COLUMNS.values(), STRING),
)

DROPPED_ROWS = build_schema(
    source_table=STRING,
    file_path=STRING,
    reason=STRING,
    bad_column=STRING,
    raw_values=MapType(STRING, STRING),
)


def _cast_to_aligned_type(
    value: Column, source_type: DataType, field: str
) -> Column | None:
    """Cast ``value`` to the field's aligned type, or return None if its type is incompatible."""
    if field not in TIME_FIELDS:
        return (
            value.cast("double")
            if isinstance(source_type, NumericType | BooleanType)
            else None
        )
    if isinstance(source_type, TimestampType):
        return from_micros(unix_micros(value))
    is_timezone_naive = isinstance(source_type, TimestampNTZType | DateType)
    return value.cast("timestamp_ntz") if is_timezone_naive else None


def _as_text_map(values: Mapping[str, Column]) -> Column:
    """Pack named values into a ``map<string,string>``, which can hold a row of any schema."""
    string_values = array(*[value.cast("string") for value in values.values()])
    return map_from_arrays(lit(list(values)), string_values).cast("map<string,string>")


@reusable
def _build_aligned_columns(*sources: StructField) -> tuple[Column, ...]:
    """Build the aligned columns for a source whose columns are named ``_0``, ``_1`` and so on."""
    columns = {
        source.name: col(f"_{position}") for position, source in enumerate(sources)
    }
    values = {
        field.name: lit(None).cast(field.dataType.typeName())
        for field in ALIGNED_FIELDS
    }
    source_by_field = {
        SOURCE_TO_BRONZE_COLUMNS[source.name]: source
        for source in sources
        if source.name in SOURCE_TO_BRONZE_COLUMNS
    }
    for field, source in source_by_field.items():
        typed = _cast_to_aligned_type(columns[source.name], source.dataType, field)
        if typed is None:
            values[TEXT_COLUMNS[field]] = columns[source.name].cast("string")
        else:
            values[field] = typed
    path = columns.pop("file_path")
    values |= {
        "file_path": path,
        "has_slice": has_slice(path),
        "raw_values": _as_text_map(columns),
    }
    return tuple(value.alias(name) for name, value in values.items())


@reusable
def _parse_field(field: str) -> Column:
    parse = parse_timestamp if field in TIME_FIELDS else parse_number
    return coalesce(field, parse(col(TEXT_COLUMNS[field])))


def parse_text_fields(df: DataFrame) -> DataFrame:
    """Fill in the fields of ``ALIGNED_FIELDS`` rows that arrived as text by parsing them."""
    return df.withColumns({field: _parse_field(field) for field in TRIP_FIELDS.names})


def align_schema(raw: DataFrame, source_table: str) -> DataFrame:
    """Align a table or stream that has a ``file_path`` column.

    Names are matched case-sensitively. If several columns map to one field, the last is used.
    """
    # Spark resolves names case-insensitively, so columns are addressed by position.
    by_position = raw.toDF(*[f"_{position}" for position in range(len(raw.columns))])
    source_table_col = lit(source_table).alias("source_table")
    return parse_text_fields(
        with_partition_columns(
            by_position.select(source_table_col, *_build_aligned_columns(*raw.schema))
        )
    )


def align_and_union(raw_tables: Mapping[str, DataFrame]) -> DataFrame:
    """Align each named source and union the results."""
    return reduce(
        DataFrame.union, [align_schema(raw, name) for name, raw in raw_tables.items()]
    )


@reusable
def is_missing(field: str) -> Column:
    """Check whether an aligned row has no source value for ``field``."""
    return isnull(field) & isnull(TEXT_COLUMNS[field])


@reusable
def unparsed_fields() -> Column:
    """Rebuild ``raw_values`` for an aligned row whose source columns are no longer available."""
    return _as_text_map(
        {
            name: coalesce(text_col, col(name).cast("string"))
            for name, text_col in TEXT_COLUMNS.items()
        }
    )


def cast_to_bronze_type(field: str) -> Column:
    """Cast an aligned field to its bronze type."""
    return truncate_to_long(col(field)) if field in INTEGER_FIELDS else col(field)


@reusable
def _first_corrupt_column() -> Column:
    """Return the name of the first infinite integer field, which marks the row corrupt, or null."""
    return coalesce(
        *[when(F.abs(field) == math.inf, field) for field in INTEGER_FIELDS]
    )


@reusable
def is_loadable() -> Column:
    """Check whether an aligned row can be loaded into bronze."""
    return col("has_slice") & _first_corrupt_column().isNull()


@reusable
def _build_conversion_columns() -> tuple[Column, ...]:
    has_slice = col("has_slice")
    dropped = struct(
        "source_table",
        "file_path",
        when(has_slice, "infinite_integer").otherwise("bad_path").alias("reason"),
        when(has_slice, _first_corrupt_column()).alias("bad_column"),
        "raw_values",
    )
    return (
        *[cast_to_bronze_type(field).alias(field) for field in TRIP_FIELDS.names],
        *map(col, SLICE_COLUMNS),
        is_loadable().alias("loadable"),
        when(~is_loadable(), dropped).alias("dropped"),
    )


def convert(aligned: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Convert aligned rows for :func:`select_bronze_rows` and :func:`select_dropped_rows`."""
    return aligned.select(*_build_conversion_columns(), *keep)


def select_bronze_rows(converted: DataFrame) -> DataFrame:
    """Return the loadable rows with the 17 bronze columns."""
    return converted.where("loadable").select(*BRONZE.names)


def select_dropped_rows(converted: DataFrame) -> DataFrame:
    """Return the rejected rows as ``DROPPED_ROWS``, each with its reason and raw values."""
    return converted.where("NOT loadable").select("dropped.*")


def standardize(raw_tables: Mapping[str, DataFrame]) -> DataFrame:
    """Standardize several named sources into one DataFrame of bronze rows."""
    return select_bronze_rows(convert(align_and_union(raw_tables)))
