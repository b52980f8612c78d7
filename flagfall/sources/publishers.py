"""Sources of monthly files: a website or mirror, or tables of published rows."""

import logging
from collections.abc import Mapping
from dataclasses import dataclass
from functools import partial, reduce
from typing import Protocol

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array_position,
    broadcast,
    col,
    collect_set,
    lit,
    sort_array,
)

from flagfall.functions import paths
from flagfall.schemas import SLICE_COLUMNS
from flagfall.session import run_concurrently
from flagfall.sources import file_tasks
from flagfall.sources.landing import LandingFolder
from flagfall.sources.scratch import materialize

log = logging.getLogger(__name__)


class Publisher(Protocol):
    def deliver(self, requested_df: DataFrame, landing: LandingFolder) -> DataFrame:
        """Write each requested ``file_name`` to its ``folder``, replacing any previous version.

        ``requested_df`` is materialized and also has each file's partition values. Returns
        ``folder``, ``status`` and ``rows_landed``; unavailable files may be omitted.
        """


@dataclass(frozen=True)
class UrlPublisher:
    """Copies files byte for byte from an ``https:``, ``http:`` or ``file:`` URL in Spark tasks.

    An interrupted or non-Parquet download lands nothing and gets the status ``failed``, so the
    next request retries that month.
    """

    base_url: str
    connections: int = 8
    timeout_seconds: float = 120

    def deliver(self, requested_df: DataFrame, landing: LandingFolder) -> DataFrame:
        download_fn = partial(
            file_tasks.download_files,
            landing.store(),
            landing.store(landing.swap.workshop / "downloads"),
            self.base_url.rstrip("/"),
            self.timeout_seconds,
        )
        results_df = materialize(
            requested_df.select("folder", "file_name")
            .repartition(self.connections)
            .mapInArrow(
                download_fn,
                "folder string, status string, rows_landed long, error string",
            ),
            "downloads",
        )
        # Safe to collect: at most one row per month in the request.
        for failure in results_df.where(col("status") == "failed").collect():
            log.warning(
                "could not fetch the file for %s: %s", failure.folder, failure.error
            )
        return results_df.drop("error")


@dataclass(frozen=True)
class TablePublisher:
    """Serves files from named raw tables, grouping rows by the file name in ``file_path``."""

    tables: Mapping[str, DataFrame]

    def files(self) -> DataFrame:
        """Return each available ``file_name`` with the sorted ``sources`` that contain its rows."""
        source_dfs = [
            raw_df.select("file_path", lit(source).alias("source"))
            for source, raw_df in self.tables.items()
        ]
        return (
            reduce(DataFrame.union, source_dfs)
            .distinct()
            .groupBy(paths.extract_file_name("file_path").alias("file_name"))
            .agg(sort_array(collect_set("source")).alias("sources"))
        )

    def deliver(self, requested_df: DataFrame, landing: LandingFolder) -> DataFrame:
        # Safe to collect: one row per month in the request, regardless of data volume.
        matched_df = materialize(
            requested_df.join(self.files(), "file_name"), "found-files"
        )
        files_to_copy = matched_df.select("folder", "sources").collect()

        def copy_source(source: str, replace: bool) -> None:
            position = array_position("sources", source)
            files_df = matched_df.where(position == 1 if replace else position > 1)
            partitions_df = broadcast(
                files_df.select(*SLICE_COLUMNS, col("file_name").alias("_wanted"))
            )
            is_requested = paths.extract_file_name("file_path") == col("_wanted")
            df = (
                self.tables[source]
                .drop(*SLICE_COLUMNS)
                .join(partitions_df, is_requested)
                .drop("_wanted")
            )
            landing.store_months(df, replace)

        # Sources have different schemas, so each is written separately. If a file spans several
        # sources, the first overwrites the month partition and the others then append to it.
        primary_sources = {file.sources[0] for file in files_to_copy}
        run_concurrently(
            requested_df.sparkSession,
            *[partial(copy_source, name, replace=True) for name in primary_sources]
        )
        for source in {name for file in files_to_copy for name in file.sources[1:]}:
            copy_source(source, replace=False)

        return landing.count_rows([file.folder for file in files_to_copy]).select(
            paths.monthly_folder().alias("folder"),
            lit("landed").alias("status"),
            col("row_count").alias("rows_landed"),
        )
