"""The trip fact table and the per-trip metrics of the gold star schema."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, col

from flagfall.functions.bins import tip_ratio, trip_bins
from flagfall.functions.times import hour_of
from flagfall.operators.regroup import RepartitionMode
from flagfall.plans.dimensions import date_dimension, time_dimension
from flagfall.plans.silver import silver_trips, repartition_valid_trips
from flagfall.schemas import FACT
from flagfall.sources.tables import Table


def trip_fact(trips: DataFrame, dates: DataFrame, hours: DataFrame) -> DataFrame:
    """Build one fact row per silver row, with date and hour ids for pickup and dropoff.

    The date and time dimensions have a fixed 7,670 and 24 rows, so they are broadcast and the
    trips are never shuffled. A date outside the dimension gets a null id.
    """
    for prefix in ("pickup", "dropoff"):
        timestamp_col = f"{prefix}_datetime"
        date_col = f"{prefix}_date"
        hour_col = f"{prefix}_hour"
        date_ids = dates.select("full_date", "date_id").toDF(
            date_col, f"{prefix}_date_id"
        )
        time_ids = hours.select("hour", "time_id").toDF(hour_col, f"{prefix}_time_id")
        trips = (
            trips.withColumns(
                {
                    date_col: col(timestamp_col).cast("date"),
                    hour_col: hour_of(timestamp_col),
                }
            )
            .join(broadcast(date_ids), date_col, "left")
            .join(broadcast(time_ids), hour_col, "left")
        )
    renamed = trips.withColumnsRenamed(
        {"taxi_type": "taxi_type_id", "payment_type": "payment_id"}
    )
    return renamed.select(*FACT.names)


def fact_from_bronze(bronze: DataFrame) -> DataFrame:
    """Build fact rows directly from bronze rows, without persisting silver or the dimensions."""
    spark = bronze.sparkSession
    return trip_fact(silver_trips(bronze), date_dimension(spark), time_dimension(spark))


def metrics_of(fact: DataFrame) -> DataFrame:
    """Compute binned metrics for each fact row. Despite its name, ``tip_percentage`` is a ratio."""
    return fact.select("trip_id", *trip_bins(), tip_ratio().alias("tip_percentage"))


def overwrite_fact(fact: Table, bronze: DataFrame) -> None:
    """Overwrite the fact table with a full rebuild from ``bronze``."""
    fact.overwrite(
        fact_from_bronze(repartition_valid_trips(bronze)), RepartitionMode.NEVER
    )


def append_to_fact(fact: Table, new_bronze_rows: DataFrame) -> None:
    """Incrementally update the fact table from new bronze rows.

    Each fact row depends only on its own trip, so appending is equivalent to a full rebuild. Only
    partitions with new trips get new files, however late those trips arrive.
    """
    fact.append(
        fact_from_bronze(repartition_valid_trips(new_bronze_rows)),
        RepartitionMode.NEVER,
    )
