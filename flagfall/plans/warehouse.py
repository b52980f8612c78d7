"""Build the silver table and the eight gold tables, all at once or one layer at a time."""

import logging
import uuid
from collections.abc import Mapping
from dataclasses import dataclass
from functools import partial, reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import count, lit

from flagfall.operators.regroup import RepartitionMode
from flagfall.plans import facts
from flagfall.plans.acquire import FetchRequest, fetch_to_landing
from flagfall.plans.incremental_ingest import IncrementalIngest, has_incomplete_load
from flagfall.plans.ingest import ingest_tables
from flagfall.plans.recipes import TABLE_SPECS, STAGES, TableSpec
from flagfall.plans.silver import overwrite_silver, repartition_valid_trips
from flagfall.plans.zones import LOOKUP_LAYOUT
from flagfall.schemas import SILVER
from flagfall.session import run_concurrently
from flagfall.sources.datasets import BRONZE_TABLE, WAREHOUSE_PATHS, ZONE_TABLE
from flagfall.sources.landing import LandingFolder
from flagfall.sources.publishers import Publisher
from flagfall.sources.scratch import scratch_scope
from flagfall.sources.storage import Location
from flagfall.sources.tables import (
    BRONZE_LAYOUT,
    TableLayout,
    Table,
    create_scratch_table,
)

log = logging.getLogger(__name__)

# A build input: either a stored table or an arbitrary DataFrame.
Source = Table | DataFrame

# Dimensions derived from the distinct codes in silver.
CODE_DIMENSIONS = ("dim_payments", "dim_rate_types")


@dataclass(frozen=True)
class Warehouse:
    """A file-based warehouse laid out as ``<root>/<layer>/<table>``."""

    root: Location

    @property
    def bronze(self) -> Table:
        return Table(self.root / WAREHOUSE_PATHS[BRONZE_TABLE], BRONZE_LAYOUT)

    @property
    def zone_lookup(self) -> Table:
        return Table(self.root / WAREHOUSE_PATHS[ZONE_TABLE], LOOKUP_LAYOUT)

    def table(self, name: str) -> Table:
        """Return a silver or gold table by name."""
        spec = TABLE_SPECS[name]
        return Table(self.root / spec.layer / name, spec.layout)

    def trip_tables(self) -> tuple[Table, Table, Table]:
        """Return the tables partitioned by pickup date: bronze, silver and the fact table."""
        return self.bronze, self.table("sl_trip_data"), self.table("fct_trip")

    def tables(self) -> dict[str, Table]:
        """Return bronze and all derived tables, keyed by ``layer.name``."""
        derived_tables = {
            f"{spec.layer}.{name}": self.table(name)
            for name, spec in TABLE_SPECS.items()
        }
        return {f"bronze.{BRONZE_TABLE}": self.bronze} | derived_tables

    def recover(self) -> None:
        """Complete any overwrites left pending by an interrupted job."""
        for table in (*self.tables().values(), self.zone_lookup):
            table.recover()

    def unbuilt(self) -> list[str]:
        """Return the names of the silver and gold tables that have never been fully built."""
        return [name for name in TABLE_SPECS if not self.table(name).is_complete()]

    def require_built(self) -> None:
        """Run recovery, then raise :class:`WarehouseError` if a silver or gold table is not built."""
        self.recover()
        if unbuilt_tables := self.unbuilt():
            raise WarehouseError(
                f"build the warehouse first; it lacks {', '.join(unbuilt_tables)}"
            )

    def publish(self) -> None:
        """Register each stored table as the view ``layer.name`` and the temporary view ``name``.

        The views read directly from the table folders, so every query sees the current files.
        Date-partitioned tables expose ``pickup_date``; filtering on it enables partition pruning.
        """
        spark = self.root.spark
        for name, table in (
            self.tables() | {f"seeds.{ZONE_TABLE}": self.zone_lookup}
        ).items():
            if table.exists():
                layer, short_name = name.split(".")
                database_path = (self.root / "_catalog" / layer).qualified.replace(
                    "'", r"\'"
                )
                table_path = table.location.qualified.replace("`", "``")
                columns = ", ".join(
                    f"CAST({field.name} AS {field.dataType.simpleString()}) AS {field.name}"
                    for field in table.layout.stored_schema
                )
                select_sql = f"SELECT {columns} FROM parquet.`{table_path}`"
                spark.sql(
                    f"CREATE DATABASE IF NOT EXISTS {layer} LOCATION '{database_path}'"
                )
                spark.sql(f"CREATE OR REPLACE VIEW {name} AS {select_sql}")
                spark.sql(
                    f"CREATE OR REPLACE TEMPORARY VIEW {short_name} AS {select_sql}"
                )

    def inventory(self) -> DataFrame:
        """Return the ``table_name``, ``layer`` and ``row_count`` of every silver and gold table."""
        count_dfs = [
            self.table(name)
            .read_or_empty()
            .agg(
                lit(name).alias("table_name"),
                lit(spec.layer).alias("layer"),
                count("*").alias("row_count"),
            )
            for name, spec in TABLE_SPECS.items()
        ]
        return reduce(DataFrame.union, count_dfs)

    def journal(self, build_id: str) -> "BuildJournal":
        return BuildJournal(self.root / "_builds" / build_id)


@dataclass(frozen=True)
class BuildJournal:
    """A persistent build log with one folder per attempt and one marker file per completed table."""

    location: Location

    def start_attempt(self) -> int:
        attempt = len(self.location.children()) + 1
        (self.location / str(attempt) / "_STARTED").touch()
        return attempt

    def record(self, attempt: int, table_name: str) -> None:
        (self.location / str(attempt) / table_name).touch()

    def finished(self) -> dict[str, int]:
        """Map each completed table to the number of the attempt that built it."""
        return {
            table_name: int(attempt)
            for attempt in self.location.children()
            for table_name in (self.location / attempt).children()
        }


class WarehouseError(RuntimeError):
    """Raised when the warehouse needs manual intervention before a job can proceed."""


class BuildError(WarehouseError):
    """Raised when tables fail to build. Retrying with the same ``build_id`` skips completed ones."""

    def __init__(self, build_id: str, failures: Mapping[str, Exception]):
        super().__init__(f"build {build_id} failed for {', '.join(sorted(failures))}")
        self.build_id = build_id
        self.failures = failures


def _build_table(
    warehouse: Warehouse, spec: TableSpec, inputs: Mapping[str, Source]
) -> None:
    parents = [
        inputs[name] if name in inputs else warehouse.table(name)
        for name in spec.parents
    ]
    # A trip's pickup date is the same in every layer, so repartition the input instead of the output.
    if spec.layout.partition_by:
        trip_source = parents[0]
        parents[0] = (
            trip_source.read_by_day()
            if isinstance(trip_source, Table)
            else repartition_valid_trips(trip_source)
        )
    parent_dfs = [
        parent.read() if isinstance(parent, Table) else parent for parent in parents
    ]
    table = warehouse.table(spec.name)
    table.overwrite(
        spec.select(*parent_dfs or [table.spark]), regroup=RepartitionMode.NEVER
    )


def build(
    warehouse: Warehouse,
    bronze: Source,
    zone_lookup: Source,
    only: str | None = None,
    build_id: str | None = None,
) -> dict[str, int]:
    """Rebuild all tables, or the layer or table named by ``only``, from their stored parents.

    Each table keeps its existing data until its replacement is complete. A failure blocks only
    downstream tables, and no table is built from a parent that has never been fully built.
    Returns a mapping from each table in this build to the attempt that completed it.
    """
    selected_tables = {
        name for name, spec in TABLE_SPECS.items() if only in (None, spec.layer, name)
    }
    if not selected_tables:
        raise ValueError(f"{only!r} is neither a layer nor a table")
    if isinstance(bronze, Table) and has_incomplete_load(bronze):
        raise WarehouseError(
            f"a load into {bronze.location.path} was stopped; run it again first"
        )
    warehouse.recover()
    parents = {
        parent
        for name in selected_tables
        for parent in TABLE_SPECS[name].parents
        if parent in TABLE_SPECS
    }
    if missing_parents := [
        name
        for name in parents - selected_tables
        if not warehouse.table(name).is_complete()
    ]:
        raise WarehouseError(f"build {', '.join(sorted(missing_parents))} first")
    build_id = build_id or uuid.uuid4().hex
    journal = warehouse.journal(build_id)
    pending_tables = selected_tables - set(journal.finished())
    attempt = journal.start_attempt()
    failures = {}

    def try_build_table(spec: TableSpec) -> None:
        try:
            _build_table(
                warehouse, spec, {"bronze": bronze, "zone_lookup": zone_lookup}
            )
        except Exception as error:
            log.error("could not build %s: %s", spec.name, error)
            failures[spec.name] = error
        else:
            journal.record(attempt, spec.name)
            pending_tables.remove(spec.name)

    for stage in STAGES:
        pending_specs = [spec for spec in stage if spec.name in pending_tables]
        ready_specs = [
            spec for spec in pending_specs if pending_tables.isdisjoint(spec.parents)
        ]
        run_concurrently(
            warehouse.root.spark,
            *[partial(try_build_table, spec) for spec in ready_specs],
        )
    if failures:
        raise BuildError(build_id, failures) from next(iter(failures.values()))
    return journal.finished()


def refresh(
    warehouse: Warehouse, raw_tables: Mapping[str, DataFrame], zone_lookup: Source
) -> None:
    """Append newly published rows to bronze, then fully rebuild silver and gold."""
    ingest_tables(raw_tables, warehouse.bronze)
    build(warehouse, warehouse.bronze, zone_lookup)


@scratch_scope()
def extend(warehouse: Warehouse, new_bronze_rows: DataFrame, token: str) -> None:
    """Incrementally load new bronze rows into the existing silver and gold tables.

    The cost depends only on the new rows. Every trip row derives from one bronze row and dimensions
    only gain codes, so the result matches a full rebuild. Retrying with the same ``token``
    completes any missing appends without writing duplicates.
    """
    staging_table = create_scratch_table(
        warehouse.root.spark, "new-trips", TableLayout(SILVER)
    )
    overwrite_silver(staging_table, new_bronze_rows)
    trips_df = staging_table.read()
    dim_date_df, dim_time_df = (
        warehouse.table(name).read() for name in ("dim_date", "dim_time")
    )
    fact_df = facts.trip_fact(trips_df, dim_date_df, dim_time_df)
    new_rows_by_table = {
        "sl_trip_data": trips_df,
        "fct_trip": fact_df,
        "trip_metrics": facts.metrics_of(fact_df),
    }
    for name in CODE_DIMENSIONS:
        new_rows_by_table[name] = (
            TABLE_SPECS[name].select(trips_df).subtract(warehouse.table(name).read())
        )
    append_tasks = [
        partial(warehouse.table(name).append_once, df, token, RepartitionMode.NEVER)
        for name, df in new_rows_by_table.items()
    ]
    run_concurrently(warehouse.root.spark, *append_tasks)


def load_new_files(warehouse: Warehouse, landing: LandingFolder) -> DataFrame:
    """Load unprocessed landing files into all layers, and return a report row for each.

    Rerunning after a failure resumes the interrupted load.
    """
    warehouse.require_built()
    return IncrementalIngest(
        landing, warehouse.bronze, downstream=partial(extend, warehouse)
    ).run()


def fetch_and_update(
    warehouse: Warehouse,
    landing: LandingFolder,
    publisher: Publisher,
    request: FetchRequest,
    zone_lookup: Source,
) -> DataFrame:
    """Run the monthly job: fetch missing files to landing and load new files into all layers.

    Builds the warehouse first if needed. Returns the report from :func:`fetch_to_landing`.
    """
    report_df = fetch_to_landing(request, publisher, landing)
    warehouse.recover()
    if not warehouse.bronze.exists():
        warehouse.bronze.overwrite(
            warehouse.bronze.read_or_empty(), RepartitionMode.NEVER
        )
    build_target = None if warehouse.unbuilt() else "dim_locations"
    build(warehouse, warehouse.bronze, zone_lookup, build_target)
    load_new_files(warehouse, landing)
    return report_df
