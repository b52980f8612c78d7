"""Data quality checks for landed files and raw rows, before ingestion standardizes them."""

import operator
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_if,
    inline,
    lit,
    map_from_arrays,
    struct,
    try_element_at,
    when,
    zeroifnull,
)

from flagfall.functions.numbers import is_finite, sum_if
from flagfall.functions.paths import is_parquet
from flagfall.functions.reuse import reusable
from flagfall.operators import standardize
from flagfall.schemas import SOURCE_TO_BRONZE_COLUMNS, TRIP_FIELDS
from flagfall.sources.landing import describe_objects

# Maps each type class in the schema drift report to a regex matching its Arrow types.
_TYPE_CLASSES = {
    "int32": "^int32$",
    "int64": "^int64$",
    "double": "^double$",
    "decimal": "^decimal",
    "text": "^(large_)?string",
    "zoned_timestamp": "^timestamp.*tz=",
    "timestamp": "^timestamp",
}

# The charges of a yellow trip that should add up to its total.
CHARGES = (
    "fare_amount",
    "extra",
    "transit_tax",
    "tip_amount",
    "tolls_amount",
    "improvement_surcharge",
    "congestion_surcharge",
    "airport_fee",
)

# Tolerate a rounding difference of one cent in a total, but not two.
ROUNDING_ALLOWANCE = 0.015


def detect_schema_drift(objects: DataFrame) -> DataFrame:
    """List each column name and type in readable landed files, and the bronze column it maps to."""
    arrow_type = col("arrow_type")
    type_classes = [
        when(arrow_type.rlike(pattern), name) for name, pattern in _TYPE_CLASSES.items()
    ]
    column_mapping = map_from_arrays(
        lit(list(SOURCE_TO_BRONZE_COLUMNS)),
        lit(list(SOURCE_TO_BRONZE_COLUMNS.values())),
    )
    return (
        describe_objects(objects.where(is_parquet("file_path")))
        .groupBy(
            "column_name", coalesce(*type_classes, lit("other")).alias("column_type")
        )
        .agg(
            try_element_at(column_mapping, "column_name").alias("feeds"),
            count("*").alias("files"),
            F.sum("row_count").alias("row_count"),
            F.min("updated_at").alias("first_seen"),
            F.max("updated_at").alias("last_seen"),
        )
    )


def summarize_quarantine(dropped: DataFrame) -> DataFrame:
    """Count dropped rows by file and reason."""
    groups = dropped.groupBy("source_table", "file_path", "reason", "bad_column")
    return groups.agg(count("*").alias("row_count"))


@reusable
def _conversion_loss_struct(field: str) -> Column:
    is_missing = standardize.is_missing(field)
    converted = standardize.cast_to_bronze_type(field)
    return struct(
        lit(field).alias("column_name"),
        count("*").alias("row_count"),
        count_if(is_missing).alias("missing"),
        count_if(~is_missing & converted.isNull()).alias("lost"),
        count_if(converted != col(field)).alias("truncated"),
    )


def count_conversion_losses(aligned: DataFrame) -> DataFrame:
    """Count missing, cast-to-null and truncated values in loadable rows, per source and field."""
    return (
        aligned.where(standardize.is_loadable())
        .groupBy("source_table")
        .agg(array(*map(_conversion_loss_struct, TRIP_FIELDS.names)).alias("losses"))
        .select("source_table", inline("losses"))
    )


def reconcile_totals(yellow_trips: DataFrame) -> DataFrame:
    """Count the rows whose total differs from the sum of their charges, per file and vendor.

    Rows without a total, or with an amount that is NaN or infinite, are counted as unchecked.
    """
    charges = [zeroifnull(name) for name in CHARGES]
    all_finite = reduce(operator.and_, map(is_finite, ["total_amount", *charges]))
    abs_diff = when(
        all_finite, F.abs(col("total_amount") - reduce(operator.add, charges))
    )
    is_mismatch = col("gap") > ROUNDING_ALLOWANCE
    return (
        yellow_trips.withColumn("gap", abs_diff)
        .groupBy("file_path", col("VendorID").alias("vendor_id"))
        .agg(
            count("*").alias("row_count"),
            count_if(col("gap").isNull()).alias("unchecked_rows"),
            count_if(is_mismatch).alias("mismatched_rows"),
            sum_if(is_mismatch, "gap").alias("gap_sum"),
        )
    )
