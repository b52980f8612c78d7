"""Queries that backfill each streaming job from a dataset directory and return the final table."""

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter

from flagfall.functions.bins import trip_bins
from flagfall.operators.sizing import apply_in_sized_partitions
from flagfall.plans.dimensions import with_zone_attributes
from flagfall.plans.views import read_zones
from flagfall.schemas import BRONZE, METRICS
from flagfall.sources import datasets
from flagfall.sources.storage import Location
from flagfall.sources.tables import (
    BRONZE_LAYOUT,
    FACT_LAYOUT,
    SILVER_LAYOUT,
    TableLayout,
    Table,
    create_scratch_table,
)
from flagfall.streaming import layers, monitors, reversals
from flagfall.streaming.runner import backfill

_Job = Callable[[DataFrame, Table, Location], DataStreamWriter]


def _backfill(
    spark: SparkSession, sf_dir: str, job: _Job, layout: TableLayout
) -> DataFrame:
    """Stream a dataset's bronze rows through ``job`` into a scratch table and return its rows."""
    table = create_scratch_table(spark, "stream", layout)
    backfill(
        {
            "bronze": (
                datasets.get_table_location(spark, sf_dir, datasets.BRONZE_TABLE),
                BRONZE,
            )
        },
        lambda streams, checkpoint: job(streams["bronze"], table, checkpoint),
    )
    return table.read_or_empty()


def stream_bronze_ingest(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the bronze table built by streaming the three raw tables, each with its own schema."""
    bronze = create_scratch_table(spark, "stream", BRONZE_LAYOUT)
    tables = {
        name: (datasets.get_table_location(spark, sf_dir, name), raw_df.schema)
        for name, raw_df in datasets.read_raw_tables(spark, sf_dir).items()
    }
    backfill(
        tables,
        lambda streams, checkpoint: layers.stream_to_bronze(
            streams, bronze, checkpoint
        ),
    )
    return bronze.read_or_empty()


def stream_silver_dedup(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the deduplicated silver table built from the bronze stream."""
    return _backfill(spark, sf_dir, layers.feed_silver, SILVER_LAYOUT)


def stream_gold_trips(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each streamed trip with its fact table IDs, boroughs, and fare and tip bins."""
    metrics = create_scratch_table(spark, "stream", TableLayout(METRICS))
    fact_df = _backfill(
        spark, sf_dir, partial(layers.feed_gold, metrics=metrics), FACT_LAYOUT
    )
    zones_df = read_zones(spark, sf_dir)
    # Versions of a trip share a trip_id, so the join to the metrics table also uses the bins.
    join_keys = ["trip_id", "fare_amount_bin", "tip_amount_bin"]
    join_inputs = fact_df.select("*", *trip_bins()), metrics.read_or_empty()[join_keys]
    trips_df = apply_in_sized_partitions(
        lambda left, right: left.join(right.distinct(), join_keys),
        join_keys,
        *join_inputs
    )
    trips_df = with_zone_attributes(
        trips_df, zones_df, "pickup_location_id", pickup_borough="borough"
    )
    trips_df = with_zone_attributes(
        trips_df, zones_df, "dropoff_location_id", dropoff_borough="borough"
    )
    return trips_df.select(
        "trip_id",
        "pickup_date_id",
        "pickup_time_id",
        "pickup_borough",
        "dropoff_borough",
        "fare_amount_bin",
        "tip_amount_bin",
    )


def stream_zone_hourly_demand(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return hourly pickup and passenger counts per zone."""
    return _backfill(
        spark, sf_dir, monitors.track_hourly_demand, monitors.HOURLY_DEMAND_LAYOUT
    )


def stream_daily_revenue_upsert(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return trip counts and revenue per day and taxi type, including late-arriving trips."""
    return _backfill(
        spark, sf_dir, monitors.track_daily_revenue, monitors.DAILY_REVENUE_LAYOUT
    )


def stream_sliding_speed(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the mean speed per borough over one-hour windows sliding every 15 minutes."""
    job = partial(monitors.track_speed, zones=read_zones(spark, sf_dir))
    return _backfill(spark, sf_dir, job, monitors.SPEED_LAYOUT)


def stream_zone_busy_periods(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each zone's periods of continuous activity."""
    activity_df = _backfill(
        spark, sf_dir, monitors.track_activity, monitors.ACTIVITY_LAYOUT
    )
    return monitors.get_busy_periods(activity_df)


def stream_reversal_alerts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return one alert per refunded charge."""
    return _backfill(
        spark, sf_dir, reversals.alert_on_reversals, reversals.ALERTS_LAYOUT
    )
