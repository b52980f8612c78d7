"""Fetch missing monthly files to the landing folder and load the years with new files."""

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import date
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    coalesce,
    col,
    concat,
    count,
    explode,
    format_string,
    lit,
    month,
    size,
    when,
    year,
    zeroifnull,
)

from flagfall.functions import paths
from flagfall.plans.ingest import ingest_files
from flagfall.schemas import ACQUIRE_REQUESTS, SLICE_COLUMNS
from flagfall.session import run_concurrently
from flagfall.sources.landing import LandingFolder
from flagfall.sources.publishers import Publisher
from flagfall.sources.scratch import materialize
from flagfall.sources.tables import Table

# Defaults for lists that a request leaves empty. Years default to the current and previous year.
DEFAULT_TAXI_TYPES = ["yellow", "green"]
DEFAULT_MONTHS = list(range(1, 13))


@dataclass(frozen=True)
class FetchRequest:
    """Which monthly files to fetch. With ``force``, months that have landed are fetched again."""

    today: date
    years: Sequence[int] = ()
    taxi_types: Sequence[str] = ()
    months: Sequence[int] = ()
    force: bool = False

    def as_log(self, spark: SparkSession) -> DataFrame:
        """Return this request as a single-row request log."""
        filters = [list(self.years), list(self.taxi_types), list(self.months)]
        values = zip(
            [1, self.today.isoformat(), *filters, self.force], ACQUIRE_REQUESTS
        )
        return spark.range(1, numPartitions=1).select(
            *[
                lit(value).cast(field.dataType).alias(field.name)
                for value, field in values
            ]
        )


def _explode_or_default(array_col: str, default: Column) -> Column:
    distinct_values = array_distinct(array_compact(array_col))
    return explode(when(size(array_col) > 0, distinct_values).otherwise(default))


def expand_requested_months(requests: DataFrame) -> DataFrame:
    """Expand each request into one row per requested monthly file.

    Future months are excluded in the year the request was made. Later years are not filtered.
    """
    request_year = year("requested_at")
    request_month = month("requested_at")
    return (
        requests.withColumn(
            "year", _explode_or_default("years", array(request_year - 1, request_year))
        )
        .withColumn("month", _explode_or_default("months", lit(DEFAULT_MONTHS)))
        .where((col("year") != request_year) | (col("month") <= request_month))
        .withColumn(
            "taxi_type", _explode_or_default("taxi_types", lit(DEFAULT_TAXI_TYPES))
        )
        .select(
            "request_id",
            *SLICE_COLUMNS,
            col("force_reprocess").eqNullSafe(True).alias("forced"),
            paths.monthly_folder().alias("folder"),
            paths.monthly_file_name().alias("file_name"),
        )
    )


def _filter_months_to_fetch(months: DataFrame, landed_files: DataFrame) -> DataFrame:
    """Keep the months that are forced, or whose folder contains no object of any kind."""
    non_empty_folders = (
        landed_files.select(paths.extract_folder("file_path").alias("innermost"))
        .distinct()
        .select(explode(paths.extract_parent_folders("innermost")).alias("occupied"))
        .distinct()
    )
    # Materialize the folders so Spark knows their size before deciding to shuffle the months.
    should_skip = (col("folder") == col("occupied")) & ~col("forced")
    return months.join(
        materialize(non_empty_folders, "occupied-folders"), should_skip, "left_anti"
    )


def plan_fetches(requests: DataFrame, landed_files: DataFrame) -> DataFrame:
    """Return the files each request must fetch, given the ``file_path`` of all landed objects."""
    return _filter_months_to_fetch(
        expand_requested_months(requests), landed_files
    ).select(
        "request_id",
        *SLICE_COLUMNS,
        "file_name",
        concat("folder", "file_name").alias("landing_path"),
    )


def get_groups_to_load(plan: DataFrame, available_files: DataFrame) -> DataFrame:
    """Return, per request, the years and taxi types with new files and the input glob for each.

    ``available_files`` has the ``file_name`` of every file available from the publisher.
    """
    return (
        plan.join(
            materialize(available_files.select("file_name"), "offered-files"),
            "file_name",
            "left_semi",
        )
        .groupBy("request_id", "year", "taxi_type")
        .agg(count("*").alias("new_files"))
        .withColumn(
            "input_pattern", format_string(paths.YEAR_GLOB, "taxi_type", "year")
        )
    )


def fetch_to_landing(
    request: FetchRequest, publisher: Publisher, landing: LandingFolder
) -> DataFrame:
    """Fetch the requested files that are missing into their landing folders, values unchanged.

    Returns one row per requested month with its ``rows_landed`` and its ``status``: ``skipped``
    if it had already landed, otherwise ``landed``, ``not_found`` or ``failed``.
    """
    landing.swap.finish()
    months = expand_requested_months(request.as_log(landing.location.spark))
    # Materialize the list so it reflects the landing folder's state before the fetch.
    to_fetch = materialize(
        _filter_months_to_fetch(months, landing.files_in(months)), "wanted-files"
    )
    fetch_results = publisher.deliver(to_fetch, landing)
    fallback_status = when(col("wanted"), "not_found").otherwise("skipped")
    report = (
        months.join(
            to_fetch.select("folder", lit(True).alias("wanted")), "folder", "left"
        )
        .join(fetch_results, "folder", "left")
        .select(
            *SLICE_COLUMNS,
            "folder",
            coalesce("status", fallback_status).alias("status"),
            zeroifnull("rows_landed").alias("rows_landed"),
        )
    )
    return materialize(report, "landing-report")


def acquire(
    request: FetchRequest, publisher: Publisher, landing: LandingFolder, bronze: Table
) -> DataFrame:
    """Fetch missing files, then run one load per year and taxi type with new files.

    Each load appends its whole year, including previously loaded months. To load each file once,
    call :func:`fetch_to_landing`, then :class:`flagfall.plans.incremental_ingest.IncrementalIngest`.
    Returns the report from :func:`fetch_to_landing`.
    """
    report = fetch_to_landing(request, publisher, landing)
    changed_groups = (
        report.where(col("status") == "landed").select("taxi_type", "year").distinct()
    )
    patterns = [paths.YEAR_GLOB % tuple(group) for group in changed_groups.collect()]
    run_concurrently(
        bronze.spark,
        *[partial(ingest_files, landing, pattern, bronze) for pattern in patterns],
    )
    return report
