"""The six dimensions of the gold star schema."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    concat,
    date_add,
    explode,
    format_string,
    lit,
    month,
    quarter,
    weekday,
    year,
    zeroifnull,
)

from flagfall.functions import labels
from flagfall.functions.times import weekday_name

# The range of the date dimension, and the ids of the first date and the first hour.
FIRST_DATE = date(2010, 1, 1)
LAST_DATE = date(2030, 12, 31)
FIRST_DATE_ID = 1001
FIRST_TIME_ID = 2001


def date_dimension(spark: SparkSession) -> DataFrame:
    """Build one row per date in the range. Ids derive from the date, so rebuilds preserve them."""
    day = col("full_date")
    return (
        spark.range((LAST_DATE - FIRST_DATE).days + 1, numPartitions=1)
        .withColumn("full_date", date_add(lit(FIRST_DATE), col("id").cast("int")))
        .select(
            (col("id") + FIRST_DATE_ID).alias("date_id"),
            day,
            year(day).cast("long").alias("year"),
            concat(lit("Q"), quarter(day)).alias("quarter"),
            month(day).cast("long").alias("month"),
            F.day(day).cast("long").alias("day"),
            weekday_name(weekday(day)).alias("day_of_week"),
            labels.day_category(day).alias("day_category"),
        )
    )


def time_dimension(spark: SparkSession) -> DataFrame:
    """Build one row per hour of the day, with its start time as an ``HH:mm:ss`` string."""
    hour = col("id")
    return spark.range(24, numPartitions=1).select(
        (hour + FIRST_TIME_ID).alias("time_id"),
        format_string("%02d:00:00", hour).alias("time_value"),
        hour.alias("hour"),
        labels.time_of_day(hour).alias("time_of_day_category"),
    )


def taxi_type_dimension(spark: SparkSession) -> DataFrame:
    """Build one row per taxi type."""
    ids = explode(lit(list(labels.TAXI_TYPES)).cast("array<long>")).alias(
        "taxi_type_id"
    )
    taxi_types = spark.range(1, numPartitions=1).select(ids)
    return taxi_types.withColumn("taxi_type", labels.taxi_type_name("taxi_type_id"))


def location_dimension(zone_lookup: DataFrame) -> DataFrame:
    """Build one row per zone in the lookup table, with values unchanged."""
    return zone_lookup.select(
        col("LocationID").alias("location_id"),
        col("Borough").alias("borough"),
        col("Zone").alias("zone"),
        "service_zone",
    )


def payment_dimension(trips: DataFrame) -> DataFrame:
    """Build one row per distinct payment type in silver."""
    codes = trips.select(zeroifnull("payment_type").alias("payment_id")).distinct()
    return codes.withColumn("payment_method", labels.payment_method("payment_id"))


def rate_dimension(trips: DataFrame) -> DataFrame:
    """Build one row per distinct rate code in silver."""
    codes = trips.select(zeroifnull("rate_code_id").alias("rate_id")).distinct()
    return codes.withColumn("rate_type", labels.rate_type("rate_id"))


def with_date_attributes(df: DataFrame, *attributes: str) -> DataFrame:
    """Add date attributes of each row's ``pickup_date``; null outside the dimension's range."""
    dates = date_dimension(df.sparkSession).withColumnRenamed(
        "full_date", "pickup_date"
    )
    return df.join(
        broadcast(dates.select("pickup_date", *attributes)), "pickup_date", "left"
    )


def with_zone_attributes(
    df: DataFrame, zones: DataFrame, key: str, **attributes: str
) -> DataFrame:
    """Add attributes of the zone in column ``key``, as ``new_name="attribute"``; null if unknown.

    The lookup table has no fixed size, so Spark decides whether to broadcast it.
    """
    attribute_cols = [
        col(attribute).alias(name) for name, attribute in attributes.items()
    ]
    return df.join(
        zones.select(col("location_id").alias(key), *attribute_cols), key, "left"
    )


def filter_known_zones(df: DataFrame, zones: DataFrame, *keys: str) -> DataFrame:
    """Keep the rows where every column in ``keys`` references a zone in the location dimension."""
    filtered = df
    for key in keys:
        filtered = filtered.join(
            zones.select(col("location_id").alias(key)), key, "left_semi"
        )
    return filtered.select(*df.columns)
