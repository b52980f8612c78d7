"""Command-line interface with one subcommand per job. See ``python -m flagfall --help``."""

import logging
from argparse import ArgumentParser, ArgumentTypeError, Namespace
from collections.abc import Callable, Sequence
from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count

from flagfall.catalog import QUERIES
from flagfall.plans import acquire, bronze_upkeep, ingest, zones
from flagfall.plans.incremental_ingest import IncrementalIngest
from flagfall.plans.recipes import LAYERS, TABLE_SPECS
from flagfall.plans.restate import restate
from flagfall.plans.warehouse import (
    Warehouse,
    WarehouseError,
    build,
    fetch_and_update,
    load_new_files,
)
from flagfall.schemas import BRONZE
from flagfall.session import build_session
from flagfall.sources.landing import PARQUET_FILES_GLOB, BATCH_ROWS, LandingFolder
from flagfall.sources.publishers import UrlPublisher
from flagfall.sources.scratch import materialize
from flagfall.sources.storage import Location
from flagfall.sources.tables import BRONZE_LAYOUT, Table, IncompleteSwapError
from flagfall.sources.zone_csv import HEADER, read_lines
from flagfall.streaming.jobs import STREAM_JOBS, build_stream_job
from flagfall.streaming.runner import (
    ManagedTableSourceError,
    run_available_now,
    read_file_stream,
)

# Console output is meant for short summaries. Use --output to write the full result.
_MAX_DISPLAY_ROWS = 100

Command = Callable[[SparkSession, Namespace], DataFrame | None]


def _get_warehouse(spark: SparkSession, options: Namespace) -> Warehouse:
    return Warehouse(Location(spark, options.warehouse))


def _get_landing_folder(spark: SparkSession, options: Namespace) -> LandingFolder:
    location = Location(spark, options.landing)
    storage_options = dict(options.storage)
    return LandingFolder(location, options.batch_rows, storage_options=storage_options)


def _build_acquire_request(options: Namespace) -> acquire.FetchRequest:
    filters = options.years, options.taxi_types, options.months
    return acquire.FetchRequest(options.today, *filters, options.force)


def _summarize_by_status(file_report_df: DataFrame) -> DataFrame:
    row_totals = [F.sum(name).alias(name) for name in ("rows_loaded", "rows_dropped")]
    return (
        file_report_df.groupBy("status")
        .agg(count("*").alias("files"), *row_totals)
        .orderBy("status")
    )


def _acquire(spark: SparkSession, options: Namespace) -> DataFrame:
    """Fetch missing monthly files; with --warehouse, also load each year that has new files."""
    request = _build_acquire_request(options)
    landing = _get_landing_folder(spark, options)
    publisher = UrlPublisher(options.publisher)
    if options.warehouse:
        report_df = acquire.acquire(
            request, publisher, landing, _get_warehouse(spark, options).bronze
        )
    else:
        report_df = acquire.fetch_to_landing(request, publisher, landing)
    return report_df.orderBy("folder")


def _monthly(spark: SparkSession, options: Namespace) -> DataFrame:
    """Fetch missing monthly files and load each new file into all layers."""
    warehouse = _get_warehouse(spark, options)
    landing = _get_landing_folder(spark, options)
    fetch_args = UrlPublisher(options.publisher), _build_acquire_request(options)
    return fetch_and_update(
        warehouse, landing, *fetch_args, warehouse.zone_lookup
    ).orderBy("folder")


def _ingest(spark: SparkSession, options: Namespace) -> DataFrame:
    """Load the landed files that match a pattern into a bronze table."""
    landing = _get_landing_folder(spark, options)
    bronze = Table(Location(spark, options.table), BRONZE_LAYOUT)
    if options.mode == "new":
        return _summarize_by_status(
            IncrementalIngest(landing, bronze, options.pattern).run()
        )
    load_fn = (
        bronze_upkeep.reload_files if options.mode == "replace" else ingest.ingest_files
    )
    return _summarize_by_status(load_fn(landing, options.pattern, bronze))


def _seed(spark: SparkSession, options: Namespace) -> DataFrame:
    """Load the zone lookup from a CSV file, quarantining malformed lines."""
    lookup = _get_warehouse(spark, options).zone_lookup
    return (
        zones.load_lookup(read_lines(spark, options.csv), lookup)
        .groupBy("status")
        .count()
    )


def _build(spark: SparkSession, options: Namespace) -> DataFrame:
    """Rebuild silver and gold from bronze and the zone lookup."""
    warehouse = _get_warehouse(spark, options)
    build(
        warehouse,
        warehouse.bronze,
        warehouse.zone_lookup,
        options.only,
        options.build_id,
    )
    return warehouse.inventory()


def _update(spark: SparkSession, options: Namespace) -> DataFrame:
    """Incrementally load new files into all layers of an already built warehouse."""
    return _summarize_by_status(
        load_new_files(
            _get_warehouse(spark, options), _get_landing_folder(spark, options)
        )
    )


def _repair(spark: SparkSession, options: Namespace) -> DataFrame:
    """Remove exact duplicates left in bronze by repeated loads."""
    counts_df = bronze_upkeep.deduplicate_bronze(_get_warehouse(spark, options).bronze)
    return counts_df.agg(
        count("*").alias("kept"), F.sum(col("copies") - 1).alias("removed")
    )


def _mend(spark: SparkSession, options: Namespace) -> DataFrame:
    """Append each repairable quarantined row to bronze exactly once."""
    repaired_df = bronze_upkeep.load_repaired_rows(
        _get_warehouse(spark, options).bronze
    )
    return repaired_df.agg(count("*").alias("rows_loaded"))


def _restate(spark: SparkSession, options: Namespace) -> DataFrame:
    """Reload the landed files that match a pattern, overwriting their months in all layers."""
    warehouse = _get_warehouse(spark, options)
    landing = _get_landing_folder(spark, options)
    batch = ingest.read_files(
        landing, materialize(landing.find(options.pattern), "listing")
    )
    restate(warehouse, batch.trips)
    batch.account(warehouse.bronze, ingest.new_load_token())
    return _summarize_by_status(batch.report)


def _compact(spark: SparkSession, options: Namespace) -> None:
    """Compact the small files left by appends in bronze, silver and gold."""
    for name, table in _get_warehouse(spark, options).tables().items():
        if table.exists():
            unit = "days" if table.layout.partition_by else "files"
            print(f"{name}: {len(table.compact())} {unit} rewritten")


def _stream(spark: SparkSession, options: Namespace) -> None:
    """Stream files of bronze rows from a folder into the warehouse tables."""
    warehouse = _get_warehouse(spark, options)
    job = build_stream_job(
        options.job, read_file_stream(Location(spark, options.inbox), BRONZE), warehouse
    )
    if options.every:
        job.trigger(processingTime=options.every).start().awaitTermination()
    else:
        run_available_now(job)


def _query(spark: SparkSession, options: Namespace) -> DataFrame:
    """Run a named check, report or model on a warehouse or another dataset folder."""
    return QUERIES[options.name](spark, options.dataset)


def _sql(spark: SparkSession, options: Namespace) -> DataFrame:
    """Run Spark SQL over the tables of a warehouse."""
    _get_warehouse(spark, options).publish()
    return spark.sql(options.statement)


def _parse_setting(text: str) -> tuple[str, str]:
    key, separator, value = text.partition("=")
    if not separator:
        raise ArgumentTypeError(f"{text!r} is not of the form KEY=VALUE")
    return key, value


def _build_parser() -> ArgumentParser:
    parser = ArgumentParser(
        prog="flagfall", description="A taxi-trip warehouse on Apache Spark."
    )
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")

    def add_command(name: str, handler: Command, *folders: str) -> Callable:
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(
            run=handler, output=None, conf=[], storage=[], force=False
        )
        add_arg = subparser.add_argument
        add_setting = partial(
            add_arg, type=_parse_setting, action="append", metavar="KEY=VALUE"
        )
        add_setting("--conf", help="a Spark setting")
        for folder in folders:
            add_arg(
                f"--{folder}",
                required=True,
                metavar="FOLDER",
                help=f"the {folder} folder",
            )
        if "landing" in folders:
            add_arg(
                "--batch-rows",
                type=int,
                default=BATCH_ROWS,
                help="rows decoded at a time",
            )
            add_setting(
                "--storage",
                help="an option of the landing folder's PyArrow file system",
            )
        if handler in (_acquire, _monthly):
            add_arg(
                "--publisher",
                required=True,
                metavar="URL",
                help="where the monthly files lie",
            )
            add_arg(
                "--years",
                type=int,
                nargs="+",
                default=(),
                help="default: this year and the last",
            )
            add_arg(
                "--taxi-types", nargs="+", default=(), help="default: yellow and green"
            )
            add_arg(
                "--months",
                type=int,
                nargs="+",
                default=(),
                help="default: all that have begun",
            )
            add_arg(
                "--today",
                type=date.fromisoformat,
                default=date.today(),
                metavar="YYYY-MM-DD",
            )
        if handler in (_query, _sql):
            add_arg(
                "--output",
                metavar="FOLDER",
                help="a new folder for the whole result, as Parquet",
            )
        return add_arg

    add_arg = add_command("acquire", _acquire, "landing")
    add_arg(
        "--warehouse",
        metavar="FOLDER",
        help="the warehouse whose bronze table to append to",
    )
    add_arg("--force", action="store_true", help="also fetch months that have landed")

    add_arg = add_command("ingest", _ingest, "landing", "table")
    add_arg(
        "--pattern",
        default=PARQUET_FILES_GLOB,
        help="* stays within a folder, ** does not",
    )
    add_arg(
        "--mode",
        choices=("new", "append", "replace"),
        default="new",
        help="load only files not loaded before (default), append all, or replace their months",
    )

    add_arg = add_command("seed", _seed, "warehouse")
    add_arg("--csv", required=True, metavar="FILE", help=f"lines of {HEADER}")

    add_arg = add_command("build", _build, "warehouse")
    add_arg(
        "--only",
        choices=(*LAYERS, *TABLE_SPECS),
        help="a layer or a table; default: everything",
    )
    add_arg("--build-id", help="give the id of a failed build to resume it")

    add_command("update", _update, "landing", "warehouse")
    add_command("monthly", _monthly, "landing", "warehouse")

    add_arg = add_command("restate", _restate, "landing", "warehouse")
    add_arg(
        "--pattern", required=True, help="must cover all files of the months to replace"
    )

    add_command("mend", _mend, "warehouse")
    add_command("repair", _repair, "warehouse")
    add_command("compact", _compact, "warehouse")

    add_arg = add_command("stream", _stream, "inbox", "warehouse")
    add_arg("job", choices=STREAM_JOBS)
    add_arg(
        "--every",
        metavar="INTERVAL",
        help="such as '1 minute'; default: catch up and stop",
    )

    add_arg = add_command("query", _query, "dataset")
    add_arg(
        "name", choices=QUERIES, metavar="NAME", help="docs/queries.md describes each"
    )

    add_arg = add_command("sql", _sql, "warehouse")
    add_arg("statement", help="such as 'SELECT count(*) FROM fct_trip'")
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    options = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("flagfall").setLevel(logging.INFO)
    try:
        result_df = options.run(build_session("flagfall", dict(options.conf)), options)
    except (
        FileNotFoundError,
        ManagedTableSourceError,
        IncompleteSwapError,
        WarehouseError,
    ) as error:
        raise SystemExit(f"flagfall: {error}") from error
    if options.output:
        result_df.write.parquet(options.output)
    elif result_df is not None:
        result_df.show(_MAX_DISPLAY_ROWS, truncate=False)
