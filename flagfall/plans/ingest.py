"""Ingest landing files or raw tables into bronze, recording dropped rows and skipped files."""

import logging
import uuid
from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    isnotnull,
    isnull,
    length,
    lit,
    when,
    zeroifnull,
)

from flagfall.functions.numbers import sum_if
from flagfall.functions.paths import has_slice, is_parquet, with_partition_columns
from flagfall.functions.times import pickup_date
from flagfall.operators import standardize
from flagfall.operators.regroup import RepartitionMode, regrouped
from flagfall.schemas import LONG, STRING, build_schema
from flagfall.session import run_concurrently
from flagfall.sources.landing import LandingFolder, inspect_objects
from flagfall.sources.scratch import materialize
from flagfall.sources.tables import TableLayout, Table

log = logging.getLogger(__name__)

FILE_REPORT = build_schema(
    file_path=STRING,
    taxi_type=STRING,
    year=LONG,
    month=LONG,
    status=STRING,
    rows_read=LONG,
    rows_dropped=LONG,
    rows_loaded=LONG,
    size=LONG,
    error=STRING,
)


def get_quarantine_table(bronze: Table) -> Table:
    """Return the quarantine table for rows dropped while loading ``bronze``."""
    return bronze.beside("quarantine", TableLayout(standardize.DROPPED_ROWS))


def get_file_report_table(bronze: Table) -> Table:
    """Return the table that records the load status of each input file for ``bronze``."""
    return bronze.beside("files", TableLayout(FILE_REPORT))


def new_load_token() -> str:
    """Generate a unique idempotency token for a new load."""
    return f"load-{uuid.uuid4().hex}"


def _filter_candidate_files(files_df: DataFrame) -> DataFrame:
    """Keep Parquet files with partition values in their path, and add those values as columns."""
    return with_partition_columns(
        files_df.where(is_parquet("file_path") & has_slice("file_path"))
    )


def _build_file_report(
    files_df: DataFrame, decoded_df: DataFrame, row_weight: Column, is_loadable: Column
) -> DataFrame:
    """Build one ``FILE_REPORT`` row per file, counting each decoded row as ``row_weight`` rows."""
    # Use error as a grouping key first: aggregating a string column would make Spark sort all rows.
    row_counts_df = decoded_df.groupBy("file_path", "error").agg(
        F.sum(row_weight).alias("rows"),
        sum_if(is_loadable, row_weight).alias("loadable"),
    )
    status = (
        when(~is_parquet("file_path"), "ignored")
        .when(isnull("taxi_type"), "bad_path")
        .when(isnotnull("error"), "unreadable")
        .otherwise("loaded")
    )

    def sum_if_readable(col_name: str) -> Column:
        return zeroifnull(when(count("error") == 0, F.sum(col_name)))

    file_stats_df = (
        files_df.unionByName(row_counts_df, allowMissingColumns=True)
        .groupBy("file_path")
        .agg(
            F.max("size").alias("size"),
            F.min("error").alias("error"),
            sum_if_readable("rows").alias("rows_read"),
            sum_if_readable("loadable").alias("rows_loaded"),
        )
        .withColumn("rows_dropped", col("rows_read") - col("rows_loaded"))
    )
    return (
        with_partition_columns(file_stats_df)
        .withColumn("status", status)
        .select(*FILE_REPORT.names)
    )


def audit_objects(objects_df: DataFrame) -> DataFrame:
    """Return a dry-run load report with one row per object in a landing snapshot."""
    files_df = objects_df.select(
        "file_path", length("content").cast("long").alias("size")
    )
    inspected_df = inspect_objects(_filter_candidate_files(objects_df))
    row_weight = coalesce("stands_for", lit(1))
    return _build_file_report(
        files_df, inspected_df, row_weight, standardize.is_loadable()
    )


@dataclass(frozen=True)
class LoadResult:
    """The result of reading a set of files: bronze rows, dropped rows and a per-file report."""

    trips: DataFrame
    dropped: DataFrame
    report: DataFrame

    def write(self, bronze: Table, token: str) -> None:
        """Append to the bronze, quarantine and file report tables. Idempotent per ``token``."""
        run_concurrently(
            bronze.spark,
            lambda: bronze.append_once(self.trips, token),
            lambda: self.account(bronze, token),
        )

    def account(self, bronze: Table, token: str) -> None:
        """Append to the quarantine and file report tables. Idempotent per ``token``."""
        run_concurrently(
            bronze.spark,
            lambda: get_quarantine_table(bronze).append_once(self.dropped, token),
            lambda: get_file_report_table(bronze).append_once(self.report, token),
            self._log_summary,
        )

    def _log_summary(self) -> None:
        agg_exprs = count("*"), F.sum("rows_loaded"), F.sum("rows_dropped")
        for status, file_count, rows_loaded, rows_dropped in (
            self.report.groupBy("status").agg(*agg_exprs).collect()
        ):
            if status == "loaded":
                log.info(
                    "%d files give %d rows; %d more are dropped",
                    file_count,
                    rows_loaded,
                    rows_dropped,
                )
            else:
                log.warning("%d files are skipped as %s", file_count, status)


def read_files(landing: LandingFolder, files_df: DataFrame) -> LoadResult:
    """Read the files in ``files_df``, which should be a materialized listing.

    A file is loaded only if it is fully readable, which is known only after every task reading it
    has finished. The files are therefore decoded once into scratch storage, and rows from readable
    files are selected from there. Later changes to a source file do not affect the load.
    """
    source_columns = {
        "source_table": lit("landing"),
        "raw_values": standardize.unparsed_fields(),
    }
    decoded_df = landing.decode(_filter_candidate_files(files_df)).withColumns(
        source_columns
    )
    converted_df = materialize(
        standardize.convert(decoded_df, keep=("file_path", "error")), "decoded-rows"
    )
    report_df = materialize(
        _build_file_report(files_df, converted_df, lit(1), col("loadable")),
        "file-report",
    )
    readable_df = converted_df.join(
        report_df.where("status = 'unreadable'"), "file_path", "left_anti"
    )
    return LoadResult(
        standardize.select_bronze_rows(readable_df),
        standardize.select_dropped_rows(readable_df),
        report_df,
    )


def ingest_files(landing: LandingFolder, pattern: str, bronze: Table) -> DataFrame:
    """Append the files that match ``pattern`` to ``bronze`` and return a report row for each.

    Unreadable files and paths without partition values are skipped. This is not idempotent; see
    :mod:`flagfall.plans.incremental_ingest` for loading each file only once.
    """
    load_result = read_files(landing, materialize(landing.find(pattern), "listing"))
    load_result.write(bronze, new_load_token())
    return load_result.report


def ingest_tables(raw_tables: Mapping[str, DataFrame], bronze: Table) -> None:
    """Append the raw tables to ``bronze`` and quarantine the dropped rows."""
    converted_df = standardize.convert(standardize.align_and_union(raw_tables))
    # Repartition before filtering, so that counting rows per day reads only the pickup column.
    repartitioned_df = regrouped(converted_df.drop("dropped"), pickup_date())
    run_concurrently(
        bronze.spark,
        lambda: bronze.append(
            standardize.select_bronze_rows(repartitioned_df), RepartitionMode.NEVER
        ),
        lambda: get_quarantine_table(bronze).append(
            standardize.select_dropped_rows(converted_df)
        ),
    )
