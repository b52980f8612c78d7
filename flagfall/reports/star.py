"""Star schema reports that join facts to a dimension, keeping dimension rows with no trips."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lower, substring_index, zeroifnull

from flagfall.functions.numbers import finite_sum, sum_if


def add_pickup_dropoff_counts(
    fact: DataFrame, dimension: DataFrame, join_key: str
) -> DataFrame:
    """Add ``pickups`` and ``dropoffs`` counts to a role-playing dimension, such as date or time."""
    foreign_keys = [f"pickup_{join_key}", f"dropoff_{join_key}"]
    is_pickup = col("role") == foreign_keys[0]
    counts = (
        fact.groupBy(*foreign_keys)
        .count()
        .unpivot("count", foreign_keys, "role", join_key)
        .groupBy(join_key)
        .agg(
            sum_if(is_pickup, "count").alias("pickups"),
            sum_if(~is_pickup, "count").alias("dropoffs"),
        )
    )
    return dimension.join(counts, join_key, "left").fillna(0, ["pickups", "dropoffs"])


def revenue_by_fleet(fact: DataFrame, taxi_types: DataFrame) -> DataFrame:
    """Aggregate trips and revenue by licensed fleet, grouping unmatched fleets under a null ID.

    ``taxi_type_id`` is a colour from the file path in the fact table but a number in the dimension,
    so the tables cannot be joined on it. The join key is the colour prefix of the fleet name.
    """
    fleets = taxi_types.withColumn(
        "colour", lower(substring_index("taxi_type", " ", 1))
    )
    return (
        fact.groupBy(col("taxi_type_id").alias("colour"))
        .agg(count("*").alias("trips"), finite_sum("total_amount").alias("revenue"))
        .join(fleets, "colour", "full")
        .groupBy(*taxi_types.columns)
        .agg(
            zeroifnull(F.sum("trips")).alias("trips"), F.sum("revenue").alias("revenue")
        )
    )
