"""Restate republished months across all layers without a full rebuild."""

import uuid

from pyspark.sql import DataFrame

from flagfall.operators.regroup import RepartitionMode
from flagfall.plans import facts
from flagfall.plans.bronze_upkeep import replace_slices
from flagfall.plans.recipes import TABLE_SPECS
from flagfall.plans.silver import silver_trips
from flagfall.plans.warehouse import CODE_DIMENSIONS, Warehouse
from flagfall.session import run_concurrently


def _rebuild_days(warehouse: Warehouse, days: list[str]) -> None:
    """Rebuild silver and gold from bronze for the given pickup days."""
    bronze_table, silver_table, fact_table = warehouse.trip_tables()
    metrics_table = warehouse.table("trip_metrics")
    silver_table.replace_partitions(
        silver_trips(bronze_table.read_by_day(days)), RepartitionMode.NEVER, days
    )
    dim_date_df, dim_time_df = (
        warehouse.table(name).read() for name in ("dim_date", "dim_time")
    )
    new_fact_df = facts.trip_fact(
        silver_table.read_by_day(days), dim_date_df, dim_time_df
    )

    def replace_metrics_and_facts() -> None:
        # Metrics have no date column, but the trip id determines the date. Replace them first,
        # while the fact table still holds the old trip ids for these days.
        affected_ids_df = (
            fact_table.read_partitions(days)
            .select("trip_id")
            .union(new_fact_df.select("trip_id"))
        )
        metrics_table.replace_matching(affected_ids_df, facts.metrics_of(new_fact_df))
        fact_table.replace_partitions(new_fact_df, RepartitionMode.NEVER, days)

    def rebuild_code_dimensions() -> None:
        for name in CODE_DIMENSIONS:
            warehouse.table(name).overwrite(
                TABLE_SPECS[name].select(silver_table.read())
            )

    run_concurrently(
        bronze_table.spark, replace_metrics_and_facts, rebuild_code_dimensions
    )


def restate(warehouse: Warehouse, republished_df: DataFrame) -> None:
    """Overwrite the bronze months in ``republished_df`` and update all downstream tables.

    The result matches a full rebuild, but only pickup days with removed or added bronze rows are
    recomputed. Those days are recorded before bronze is modified, so a retry after an interruption
    also rebuilds the days that can no longer be identified from bronze.
    """
    warehouse.require_built()
    pending_dir = warehouse.root / "_restatements" / "due"

    def record_pending_days(days: set[str]) -> None:
        pending_dir.make_folder()
        for day in days:
            (pending_dir / f"day={day}").make_folder()

    replace_slices(warehouse.bronze, republished_df, before_change=record_pending_days)
    _rebuild_days(
        warehouse, [name.removeprefix("day=") for name in pending_dir.children()]
    )
    pending_dir.rename_to(pending_dir.parent / f"done-{uuid.uuid4().hex}")
