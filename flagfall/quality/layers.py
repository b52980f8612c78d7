"""Cross-layer checks: rejected rows, key uniqueness, referential integrity and row counts."""

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    col,
    count,
    count_if,
    explode,
    greatest,
    grouping,
    inline,
    isnull,
    lit,
    struct,
    when,
    zeroifnull,
)

from flagfall.functions.keys import surrogate_key, trip_id, trip_key_parts
from flagfall.functions.numbers import finite_sum, share_of_group_total, sum_if
from flagfall.functions.rules import validity_rules
from flagfall.functions.times import pickup_date
from flagfall.schemas import (
    BOOLEAN,
    BRONZE,
    SILVER,
    SLICE_COLUMNS,
    TRIP_NATURAL_KEY,
    extend_schema,
)
from flagfall.sources.tables import TableLayout, Table

REJECT_FLAGS = ("bad_passengers", "bad_fare", "bad_distance", "bad_interval")
REJECTS_LAYOUT = TableLayout(
    extend_schema(BRONZE, **dict.fromkeys(REJECT_FLAGS, BOOLEAN))
)

# Maps each foreign key column of the fact table to its (dimension table, dimension key).
FOREIGN_KEYS = {
    "pickup_date_id": ("dim_date", "date_id"),
    "dropoff_date_id": ("dim_date", "date_id"),
    "pickup_time_id": ("dim_time", "time_id"),
    "dropoff_time_id": ("dim_time", "time_id"),
    "pickup_location_id": ("dim_locations", "location_id"),
    "dropoff_location_id": ("dim_locations", "location_id"),
    "payment_id": ("dim_payments", "payment_id"),
    "rate_code_id": ("dim_rate_types", "rate_id"),
    "taxi_type_id": ("dim_taxi_types", "taxi_type_id"),
}

# Keys share low-cardinality grouping sets, so each row is expanded three times instead of nine.
_FOREIGN_KEY_GROUPS = (
    ("pickup_date_id", "dropoff_date_id", "pickup_time_id", "dropoff_time_id"),
    ("pickup_location_id", "dropoff_location_id"),
    ("payment_id", "rate_code_id", "taxi_type_id"),
)


def store_and_count_rejects(bronze: DataFrame, rejects: Table) -> DataFrame:
    """Write the rows that fail silver validation to ``rejects``, with a flag for each rule.

    Returns row counts per slice and flag combination, including the rows that pass.
    """
    rules = validity_rules().items()
    flagged = bronze.withColumns(
        {f"bad_{name}": ~rule.eqNullSafe(True) for name, rule in rules}
    )
    rejects.overwrite(flagged.where(greatest(*REJECT_FLAGS)))
    return (
        flagged.groupBy(*SLICE_COLUMNS, *REJECT_FLAGS)
        .agg(count("*").alias("row_count"))
        .withColumn("share", share_of_group_total("row_count", *SLICE_COLUMNS))
    )


def find_duplicate_keys(trips: DataFrame) -> DataFrame:
    """Find trip ids that occur more than once in silver, as exact duplicates or conflicting rows.

    Trips are grouped by natural key, so the surrogate key is hashed only for duplicates.
    """
    return (
        trips.groupBy(*[name for name in SILVER.names if name != "trip_id"])
        .count()
        .groupBy(
            *[
                part.alias(name)
                for part, name in zip(trip_key_parts(), TRIP_NATURAL_KEY)
            ]
        )
        .agg(F.sum("count").alias("row_count"), count("*").alias("versions"))
        .where(col("row_count") > 1)
        .select(
            surrogate_key(*TRIP_NATURAL_KEY).alias("trip_id"),
            "pickup_datetime",
            "row_count",
            "versions",
            (col("versions") > 1).alias("conflicting"),
        )
    )


def _key_value_columns(fact_column: str, key: str) -> list[Column]:
    return [
        lit(fact_column).alias("fact_column"),
        col(key).cast("string").alias("value"),
    ]


def count_key_values(fact: DataFrame) -> DataFrame:
    """Return the ``count`` of each ``value`` per foreign key (``fact_column``)."""
    key_structs = [
        when(grouping(key) == 0, struct(*_key_value_columns(key, key)))
        for key in FOREIGN_KEYS
    ]
    return (
        fact.groupingSets(_FOREIGN_KEY_GROUPS, *FOREIGN_KEYS)
        .agg(array(*key_structs).alias("cells"), count("*").alias("count"))
        .select(inline(array_compact("cells")), "count")
        .groupBy("fact_column", "value")
        .agg(F.sum("count").alias("count"))
    )


def check_foreign_keys(
    key_counts: DataFrame, dimensions: Mapping[str, DataFrame]
) -> DataFrame:
    """Count null rows, orphan rows and distinct orphan values per foreign key of the fact table.

    ``key_counts`` comes from :func:`count_key_values`, so no fact rows are joined. Keys are
    compared as strings, as the fact stores the taxi type's name where the dimension has a number.
    """
    dimension_keys = [
        dimensions[table].select(
            *_key_value_columns(fact_column, key), lit(True).alias("known")
        )
        for fact_column, (table, key) in FOREIGN_KEYS.items()
    ]
    fact_columns = explode(lit(list(FOREIGN_KEYS))).alias("fact_column")
    is_orphan = col("value").isNotNull() & col("known").isNull()
    return (
        key_counts.join(
            reduce(DataFrame.union, dimension_keys).distinct(),
            ["fact_column", "value"],
            "left",
        )
        .unionByName(
            key_counts.sparkSession.range(1).select(fact_columns),
            allowMissingColumns=True,
        )
        .groupBy("fact_column")
        .agg(
            zeroifnull(F.sum("count")).alias("row_count"),
            sum_if(col("value").isNull(), "count").alias("null_rows"),
            sum_if(is_orphan, "count").alias("orphan_rows"),
            count_if(is_orphan).alias("orphan_values"),
        )
    )


def reconcile_layers(
    bronze: DataFrame, silver: DataFrame, fact: DataFrame
) -> DataFrame:
    """Return each layer's row count and the fact table's revenue per taxi type and pickup date."""
    null_amount = lit(None).cast("double").alias("total_amount")
    combined = (
        bronze.select(
            "taxi_type", pickup_date(), null_amount, lit("bronze").alias("layer")
        )
        .union(silver.select("taxi_type", pickup_date(), null_amount, lit("silver")))
        .union(fact.select("taxi_type_id", "pickup_date", "total_amount", lit("fact")))
    )
    layer_counts = [
        count_if(col("layer") == layer).alias(f"{layer}_rows")
        for layer in ("bronze", "silver", "fact")
    ]
    revenue = finite_sum("total_amount").alias("revenue")
    return combined.groupBy("taxi_type", "pickup_date").agg(*layer_counts, revenue)


def trace_trips(bronze: DataFrame, silver: DataFrame) -> DataFrame:
    """Count bronze rows (valid or not), source files and silver rows per trip id."""
    trip_keys = ["trip_id", "pickup_datetime"]
    bronze_counts = (
        bronze.withColumn("trip_id", trip_id())
        .groupBy(*trip_keys, *SLICE_COLUMNS)
        .count()
    )
    return (
        bronze_counts.unionByName(silver[trip_keys], allowMissingColumns=True)
        .groupBy(trip_keys)
        .agg(
            zeroifnull(F.sum("count")).alias("bronze_rows"),
            count("count").alias("deliveries"),
            count_if(isnull("count")).alias("silver_rows"),
        )
    )


def describe_columns(
    spark: SparkSession, qualified_name: str, columns: Sequence[str]
) -> DataFrame:
    """Return the type, row count and null count of ``columns`` in a published ``layer.table``."""
    df, (layer, table) = spark.table(qualified_name).select(
        *columns
    ), qualified_name.split(".")
    column_stats = [
        struct(
            lit(layer).alias("layer"),
            lit(table).alias("table_name"),
            lit(column).alias("column_name"),
            lit(data_type).alias("data_type"),
            count("*").alias("row_count"),
            count_if(isnull(column)).alias("null_rows"),
        )
        for column, data_type in df.dtypes
    ]
    return df.agg(array(*column_stats).alias("described")).select(inline("described"))
