"""Configure the jobs that consume the bronze stream with their warehouse tables and checkpoints."""

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter

from flagfall.plans.warehouse import Warehouse
from flagfall.sources.tables import Table
from flagfall.streaming import layers, monitors, reversals

_MONITORS = {
    "hourly_demand": (monitors.track_hourly_demand, monitors.HOURLY_DEMAND_LAYOUT),
    "daily_revenue": (monitors.track_daily_revenue, monitors.DAILY_REVENUE_LAYOUT),
    "zone_activity": (monitors.track_activity, monitors.ACTIVITY_LAYOUT),
    "reversal_alerts": (reversals.alert_on_reversals, reversals.ALERTS_LAYOUT),
}

STREAM_JOBS = ("silver", "gold", "speed", *_MONITORS)


def build_stream_job(
    name: str, bronze_stream: DataFrame, warehouse: Warehouse
) -> DataStreamWriter:
    """Build one of ``STREAM_JOBS``. All but ``silver`` and ``gold`` write to ``monitors/<name>``."""
    checkpoint_dir = warehouse.root / "_streams" / name
    output_dir = warehouse.root / "monitors" / name
    if name == "silver":
        return layers.feed_silver(
            bronze_stream, warehouse.table("sl_trip_data"), checkpoint_dir
        )
    if name == "gold":
        fact_table = warehouse.table("fct_trip")
        metrics_table = warehouse.table("trip_metrics")
        return layers.feed_gold(
            bronze_stream, fact_table, checkpoint_dir, metrics_table
        )
    if name == "speed":
        speed_table = Table(output_dir, monitors.SPEED_LAYOUT)
        zones_df = warehouse.table("dim_locations").read()
        return monitors.track_speed(
            bronze_stream, speed_table, checkpoint_dir, zones_df
        )
    build_writer, layout = _MONITORS[name]
    return build_writer(bronze_stream, Table(output_dir, layout), checkpoint_dir)
