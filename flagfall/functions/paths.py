"""Parse partition values from monthly file paths, and build paths from partition values."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    concat,
    greatest,
    left,
    length,
    lit,
    lpad,
    regexp_replace,
    regexp_substr,
    size,
    split,
    substring_index,
    transform,
)

from flagfall.functions.numbers import as_column

# A path encodes taxi type, year and month in its folders or file name. Folders take precedence.
FOLDER_PATTERN = r"taxi_type=(\w+)/year=(\d{4})/month=(\d{1,2})"
FILE_NAME_PATTERN = r"(\w+)_tripdata_(\d{4})-(\d{2})"

# Matches all landed files for one taxi type and year.
YEAR_GLOB = "taxi_type=%s/year=%d/month=*/*.parquet"


def has_slice(path: Column | str) -> Column:
    """Check whether a path encodes a taxi type, year and month. Never returns null."""
    return (
        as_column(path).rlike(f"{FOLDER_PATTERN}|{FILE_NAME_PATTERN}").eqNullSafe(True)
    )


def with_partition_columns(
    df: DataFrame, path: Column | str = "file_path"
) -> DataFrame:
    """Add ``taxi_type``, ``year`` and ``month`` parsed from the path; all null if it has no match."""
    # Normalize file names to the folder format, so a typical path needs one regex search and a
    # few substring operations.
    file_name_match = regexp_substr(path, lit(FILE_NAME_PATTERN))
    partition_path = coalesce(
        regexp_substr(path, lit(FOLDER_PATTERN)),
        regexp_replace(
            file_name_match, FILE_NAME_PATTERN, "taxi_type=$1/year=$2/month=$3"
        ),
    )
    taxi_type, year, month = (
        substring_index(substring_index("_folders", "/", depth), "=", -1)
        for depth in (1, 2, 3)
    )
    partition_cols = {
        "taxi_type": taxi_type,
        "year": year.cast("long"),
        "month": month.cast("long"),
    }
    # Use a temporary column to avoid re-evaluating the regex for each partition column.
    return (
        df.withColumn("_folders", partition_path)
        .withColumns(partition_cols)
        .drop("_folders")
    )


def is_parquet(path: Column | str) -> Column:
    """Check whether a path ends in ``.parquet``, which excludes files such as partial uploads."""
    return as_column(path).endswith(".parquet")


def extract_file_name(path: Column | str) -> Column:
    """Return the last segment of a path."""
    return substring_index(path, "/", -1)


def extract_folder(path: Column | str) -> Column:
    """Return a path up to and including its last slash."""
    return left(path, length(path) - length(extract_file_name(path)))


def extract_parent_folders(path: Column | str) -> Column:
    """Return every path prefix that ends in a slash: ``a/b/c`` gives ``a/`` and ``a/b/``."""
    segments = split(path, "/")
    return transform(
        F.slice(segments, 1, size(segments) - 1),
        lambda _, i: concat(array_join(F.slice(segments, 1, i + 1), "/"), lit("/")),
    )


def padded_month() -> Column:
    """Return ``month`` as a string, zero-padded to at least two characters."""
    month = col("month").cast("string")
    return lpad(month, greatest(length(month), lit(2)), "0")


def monthly_file_name() -> Column:
    """Build the published file name for a row's partition: ``T_tripdata_YYYY-MM.parquet``."""
    parts = ("taxi_type", lit("_tripdata_"), "year", lit("-"), padded_month())
    return concat(*parts, lit(".parquet"))


def monthly_folder() -> Column:
    """Build the landing folder path for a row's partition: ``taxi_type=T/year=YYYY/month=MM/``."""
    parts = (lit("taxi_type="), "taxi_type", lit("/year="), "year", lit("/month="))
    return concat(*parts, padded_month(), lit("/"))
