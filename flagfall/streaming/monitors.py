"""Running aggregates of the trip stream, upserted into tables after every micro-batch.

Each batch writes the current totals of the updated groups rather than increments, so writes are
idempotent. The tables are partitioned by day, so a late trip rewrites only its own partition.
"""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, try_sum, window
from pyspark.sql.streaming import DataStreamWriter
from pyspark.sql.types import DataType

from flagfall.functions.numbers import finite_sum
from flagfall.functions.rules import is_trip, mean_speed, is_valid_for_speed
from flagfall.functions.times import MINUTE, from_micros, pickup_date, to_micros
from flagfall.operators.timelines import sessionize_bursts
from flagfall.plans.dimensions import with_zone_attributes
from flagfall.schemas import DATE, DOUBLE, LONG, STRING, TIMESTAMP, build_schema
from flagfall.sources.scratch import persisted
from flagfall.sources.storage import Location
from flagfall.sources.tables import TableLayout, Table
from flagfall.streaming.runner import batch_sink

# Maximum gap between consecutive pickups within one of a zone's busy periods.
BUSY_GAP_MINUTES = 15


def _to_date(column: str) -> Column:
    return col(column).cast("date")


def _build_daily_layout(time_column: str, **columns: DataType) -> TableLayout:
    return TableLayout(
        build_schema(**columns), "day", partial(_to_date, time_column), [time_column]
    )


HOURLY_DEMAND_LAYOUT = _build_daily_layout(
    "hour_start",
    pickup_location_id=LONG,
    hour_start=TIMESTAMP,
    trips=LONG,
    passengers=LONG,
)
DAILY_REVENUE_LAYOUT = _build_daily_layout(
    "pickup_date",
    pickup_date=DATE,
    taxi_type=STRING,
    trips=LONG,
    revenue=DOUBLE,
    last_pickup=TIMESTAMP,
)
SPEED_LAYOUT = _build_daily_layout(
    "window_start", borough=STRING, window_start=TIMESTAMP, trips=LONG, mph=DOUBLE
)
ACTIVITY_LAYOUT = _build_daily_layout(
    "slot_start",
    pickup_location_id=LONG,
    slot_start=TIMESTAMP,
    first_pickup=TIMESTAMP,
    last_pickup=TIMESTAMP,
    trips=LONG,
)


def _upsert_sink(
    totals_df: DataFrame, keys: Sequence[str], table: Table, checkpoint: Location
) -> DataStreamWriter:
    def upsert_batch(updates_df: DataFrame, _token: str) -> None:
        with persisted(updates_df):
            table.upsert(updates_df, keys)

    return batch_sink(totals_df, upsert_batch, checkpoint)


def _extract_window_start(windowed_df: DataFrame, output_column: str) -> DataFrame:
    return windowed_df.withColumn(output_column, col("window.start")).drop("window")


def track_hourly_demand(
    bronze_stream: DataFrame, table: Table, checkpoint: Location
) -> DataStreamWriter:
    """Upsert pickup and passenger counts per zone and one-hour tumbling window."""
    totals_df = (
        bronze_stream.where(is_trip())
        .groupBy("pickup_location_id", window("pickup_datetime", "1 hour"))
        .agg(count("*").alias("trips"), try_sum("passenger_count").alias("passengers"))
    )
    keys = ["pickup_location_id", "hour_start"]
    return _upsert_sink(
        _extract_window_start(totals_df, "hour_start"), keys, table, checkpoint
    )


def track_daily_revenue(
    bronze_stream: DataFrame, table: Table, checkpoint: Location
) -> DataStreamWriter:
    """Upsert trip counts and revenue per pickup date and taxi type, including late trips."""
    totals_df = (
        bronze_stream.where(is_trip())
        .groupBy(pickup_date(), "taxi_type")
        .agg(
            count("*").alias("trips"),
            finite_sum("total_amount").alias("revenue"),
            F.max("pickup_datetime").alias("last_pickup"),
        )
    )
    return _upsert_sink(totals_df, ["pickup_date", "taxi_type"], table, checkpoint)


def track_speed(
    bronze_stream: DataFrame, table: Table, checkpoint: Location, zones: DataFrame
) -> DataStreamWriter:
    """Upsert the mean speed per dropoff borough over one-hour windows sliding every 15 minutes."""
    trips_df = bronze_stream.where(is_trip() & is_valid_for_speed())
    totals_df = (
        with_zone_attributes(trips_df, zones, "dropoff_location_id", borough="borough")
        .groupBy("borough", window("dropoff_datetime", "1 hour", "15 minutes"))
        .agg(count("*").alias("trips"), mean_speed().alias("mph"))
    )
    keys = ["borough", "window_start"]
    return _upsert_sink(
        _extract_window_start(totals_df, "window_start"), keys, table, checkpoint
    )


def track_activity(
    bronze_stream: DataFrame, table: Table, checkpoint: Location
) -> DataStreamWriter:
    """Upsert each zone's first and last pickup per time slot, for :func:`get_busy_periods`.

    The slot length equals the session gap, so all pickups in a slot belong to one busy period. A
    late trip therefore updates one slot, whereas a session window would have to retract whole periods.
    """
    totals_df = (
        bronze_stream.where(is_trip())
        .dropna(subset="pickup_location_id")
        .groupBy(
            "pickup_location_id",
            window("pickup_datetime", f"{BUSY_GAP_MINUTES} minutes"),
        )
        .agg(
            F.min("pickup_datetime").alias("first_pickup"),
            F.max("pickup_datetime").alias("last_pickup"),
            count("*").alias("trips"),
        )
    )
    keys = ["pickup_location_id", "slot_start"]
    return _upsert_sink(
        _extract_window_start(totals_df, "slot_start"), keys, table, checkpoint
    )


def get_busy_periods(activity_df: DataFrame) -> DataFrame:
    """Sessionize the time slots from :func:`track_activity` into busy periods per zone."""
    bursts_df = activity_df.select(
        "pickup_location_id",
        to_micros("first_pickup").alias("first"),
        to_micros("last_pickup").alias("last"),
        col("trips").alias("events"),
    )
    return sessionize_bursts(
        bursts_df, ["pickup_location_id"], BUSY_GAP_MINUTES * MINUTE
    ).select(
        "pickup_location_id",
        from_micros("first").alias("first_pickup"),
        from_micros("last").alias("last_pickup"),
        col("events").alias("trips"),
    )
