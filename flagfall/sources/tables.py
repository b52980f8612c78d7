"""Parquet tables with a fixed schema, one partition column and a sort order within each file."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Sequence
from dataclasses import dataclass
from datetime import datetime, timedelta
from functools import cached_property, reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    expr,
    isnull,
    lit,
    struct,
    when,
)
from pyspark.sql.types import StructType

from flagfall import schemas
from flagfall.functions.keys import row_hash, null_safe_join_condition
from flagfall.functions.times import pickup_date
from flagfall.operators.regroup import (
    RepartitionMode,
    get_bucket_count,
    regrouped,
    get_scan_count,
)
from flagfall.session import apply_session_tuning
from flagfall.sources.scratch import create_scratch_folder
from flagfall.sources.storage import Location
from flagfall.sources.swap import DirectorySwap, swap_lock

# The partition name that Spark uses for null values.
_NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"

# Files below this size take about as long to open as to read.
SMALL_FILE_BYTES = 8 * 2**20

# Scans are split by bytes, so cap the rows per file to avoid skew on highly compressible data.
MAX_FILE_ROWS = 2_000_000

# Trip IDs dominate table size. Zstandard compresses their hex digits by half; Snappy cannot.
# Parquet v2 pages store string data and lengths separately, so the fastest level compresses best.
_PARQUET_WRITE_OPTIONS = {
    "compression": "zstd",
    "parquet.compression.codec.zstd.level": 1,
    "parquet.writer.version": "v2",
}

# Marker file present in every table with at least one completed write.
COMPLETION_MARKER = "_COMPLETE"

# Rows that average fewer bytes than this on disk are mostly duplicates.
_COPY_BYTES = 4

# For a day with at most this many distinct sort key values, only the matching pages are read.
_LOW_CARDINALITY_THRESHOLD = 16


class IncompleteSwapError(RuntimeError):
    """Raised when reading a table whose directory swap has not finished."""


@dataclass(frozen=True)
class TableLayout:
    """A table's schema, partitioning and sort order.

    ``partition_by`` names a date column. If it is not part of ``schema``, ``partition_value``
    derives it, and it appears only in directory names.
    """

    schema: StructType
    partition_by: str | None = None
    partition_value: Callable[[], Column] | None = None
    cluster_by: Sequence[str] = ()

    @property
    def stored_schema(self) -> StructType:
        """``schema`` with the partition column appended, if not already included."""
        if self.partition_by in (None, *self.schema.names):
            return self.schema
        return schemas.extend_schema(self.schema, **{self.partition_by: schemas.DATE})


BRONZE_LAYOUT = TableLayout(
    schemas.BRONZE, "pickup_date", pickup_date, schemas.SLICE_COLUMNS
)
SILVER_LAYOUT = TableLayout(
    schemas.SILVER, "pickup_date", pickup_date, ("pickup_location_id", "payment_type")
)
FACT_LAYOUT = TableLayout(
    schemas.FACT, "pickup_date", cluster_by=(*schemas.ROUTE_COLUMNS, "payment_id")
)


def no_rows(spark: SparkSession, schema: StructType) -> DataFrame:
    """Return an empty DataFrame that the optimizer recognizes as empty."""
    null_columns = [
        lit(None).cast(field.dataType).alias(field.name) for field in schema
    ]
    return spark.range(0).select(*null_columns).where(lit(False))


def _partition_name(day: Column) -> Column:
    return coalesce(day.cast("string"), lit(_NULL_PARTITION))


def _collect_partition_names(df: DataFrame) -> set[str]:
    """Collect the partition names for column ``day``: at most one short string per date."""
    names_df = df.select("day").distinct().select(_partition_name(col("day")))
    return {row[0] for row in names_df.collect()}


def _is_fragmented(small_file_bytes: int) -> Column:
    """Return whether a group of files has more small files than their row count requires."""
    is_small = col("size") < small_file_bytes
    return count_if(is_small) > get_bucket_count(
        F.sum(when(is_small, col("row_count")))
    )


@dataclass(frozen=True)
class Table:
    """A directory of Parquet files that any engine can read, created on first write.

    Existing rows are only replaced through a :class:`DirectorySwap`, so they remain readable until
    their replacement is fully written, and an interrupted job loses none of them.
    """

    location: Location
    layout: TableLayout

    @property
    def spark(self) -> SparkSession:
        return apply_session_tuning(self.location.spark)

    @cached_property
    def _swap(self) -> DirectorySwap:
        return DirectorySwap(self.location)

    def exists(self) -> bool:
        return self.location.exists() or self._swap.is_unfinished()

    def is_complete(self) -> bool:
        """Return whether a write has completed, so downstream tables can be built from this one."""
        return (
            self.location / COMPLETION_MARKER
        ).exists() and not self._swap.is_unfinished()

    def recover(self) -> None:
        """Complete an interrupted swap. Jobs call this before modifying the table."""
        self._swap.finish()

    def beside(self, suffix: str, layout: TableLayout) -> Table:
        """Return a sibling table at ``<path>_<suffix>``, such as this table's quarantine."""
        return Table(
            Location(self.spark, f"{self.location.path.rstrip('/')}_{suffix}"), layout
        )

    def read(self) -> DataFrame:
        """Read all rows. Fails if the table was never written."""
        return self.read_with_partition().select(*self.layout.schema.names)

    def read_with_partition(self) -> DataFrame:
        """Read all rows, including the partition column so that filters can prune partitions."""
        self._require_settled()
        return self._open([self.location.path])

    def read_or_empty(self) -> DataFrame:
        """Read all rows, or return an empty DataFrame if the table was never written."""
        return self.read() if self.exists() else no_rows(self.spark, self.layout.schema)

    def read_partitions(self, partitions: Iterable[str]) -> DataFrame:
        """Read the given partitions without listing the files of any other partition."""
        self._require_settled()
        partition_dirs = {self._folder_name(partition) for partition in partitions}
        return self._read_entries(
            name for name in self.location.children() if name in partition_dirs
        )

    def read_by_day(self, partitions: Iterable[str] | None = None) -> DataFrame:
        """Read the given partitions (all by default), distributed for a date-partitioned write.

        Stored partitions are already bucketed. However, scans are split by bytes, so all buckets of
        a duplicate-heavy, highly compressed day would go to one task. Only those days are shuffled.
        """
        stored_partitions = self.partitions()
        if partitions is None:
            df = self.read_with_partition()
        elif stored_partitions := stored_partitions.intersection(partitions):
            df = self._open(
                [
                    (self.location / self._folder_name(day)).path
                    for day in stored_partitions
                ]
            )
        else:
            return self.read_partitions(())
        # Count each file's size only on its first row to avoid grouping all rows by file name.
        total_bytes = F.sum(
            when(col("_metadata.row_index") == 0, col("_metadata.file_size"))
        )
        is_skewed = (get_bucket_count(count("*")) > 1) & (
            total_bytes < _COPY_BYTES * count("*")
        )
        day = col(self.layout.partition_by)
        stats_df = df.groupBy(day).agg(
            count("*").alias("rows"), is_skewed.alias("is_packed")
        )
        partition_stats = (
            stats_df.withColumn("name", _partition_name(day)).drop(day).collect()
        )
        # Spark splits each scan across all cores, so more scans mean fewer rows to sort per task.
        unskewed_counts = {
            row.name: row.rows for row in partition_stats if not row.is_packed
        }
        num_scans = get_scan_count(
            sum(unskewed_counts.values()), self.spark.sparkContext.defaultParallelism
        )
        if num_scans == 1 and len(unskewed_counts) == len(partition_stats):
            return df.select(*self.layout.schema.names)
        scan_dfs = [
            self.read_partitions(sorted(unskewed_counts)[i::num_scans])
            for i in range(num_scans)
        ]
        if skewed_partitions := [row.name for row in partition_stats if row.is_packed]:
            scan_dfs.append(
                regrouped(
                    self.read_partitions(skewed_partitions), self._partition_value()
                )
            )
        return reduce(DataFrame.union, scan_dfs)

    def read_pickups(self, start: datetime, end: datetime) -> DataFrame:
        """Read rows with a pickup time in ``[start, end)``, scanning only those partitions."""
        first_day = start.date().isoformat()
        last_day = (end - timedelta.resolution).date().isoformat()
        stored_partitions = (
            name.partition("=")[2] for name in self.location.children()
        )
        start_ts, end_ts = (
            lit(str(bound)).cast("timestamp_ntz") for bound in (start, end)
        )
        in_range = (col("pickup_datetime") >= start_ts) & (
            col("pickup_datetime") < end_ts
        )
        return self.read_partitions(
            day for day in stored_partitions if first_day <= day <= last_day
        ).where(in_range)

    def read_around(self, df: DataFrame) -> DataFrame:
        """Read a superset of the rows that match ``df`` on partition and leading sort key.

        A few late-arriving rows thus require only a few pages per old partition, not a full scan.
        """
        sort_key = self.layout.cluster_by[0]
        day_keys_df = df.select(
            _partition_name(self._partition_value()).alias("day"), sort_key
        ).distinct()
        capped_values = F.slice(
            collect_list(struct(sort_key))[sort_key], 1, _LOW_CARDINALITY_THRESHOLD + 1
        )
        values_by_day = dict(day_keys_df.groupBy("day").agg(capped_values).collect())
        low_cardinality_days = {
            day
            for day in values_by_day
            if len(values_by_day[day]) <= _LOW_CARDINALITY_THRESHOLD
        }
        key_values = {
            value for day in low_cardinality_days for value in values_by_day[day]
        }
        key_filter = col(sort_key).isin(list(key_values - {None})) | (
            isnull(sort_key) & (None in key_values)
        )
        filtered_df = self.read_partitions(low_cardinality_days).where(key_filter)
        return self.read_partitions(values_by_day.keys() - low_cardinality_days).union(
            filtered_df
        )

    def partitions(self) -> set[str]:
        """Return the stored partition names, or an empty set if the table was never written."""
        return {name.partition("=")[2] for name in self.location.children()}

    def partitions_of(self, df: DataFrame) -> set[str]:
        """Return the names of the partitions that the rows of ``df`` belong to."""
        return _collect_partition_names(df.select(self._partition_value().alias("day")))

    def falls_into(self, partitions: Iterable[str]) -> Column:
        """Return a predicate that matches rows in the given partitions."""
        names = set(partitions)
        day = self._partition_value()
        dates = [expr(f"DATE '{name}'") for name in names - {_NULL_PARTITION}]
        return when(day.isNull(), _NULL_PARTITION in names).otherwise(day.isin(dates))

    def overwrite(
        self, df: DataFrame, regroup: RepartitionMode = RepartitionMode.BY_ROWS
    ) -> None:
        """Overwrite the entire table. ``df`` may read from this table."""
        staging_dir = self._swap.new_draft()
        self._write(df, regroup, staging_dir)
        self._mark_complete(staging_dir)
        self._swap.replace_all(staging_dir)

    def append(
        self, df: DataFrame, regroup: RepartitionMode = RepartitionMode.BY_ROWS
    ) -> None:
        """Append rows without modifying existing files."""
        self.recover()
        self._write(df, regroup, self.location, "append")
        self._mark_complete(self.location)

    def append_once(
        self,
        df: DataFrame,
        idempotency_key: str,
        regroup: RepartitionMode = RepartitionMode.BY_ROWS,
    ) -> None:
        """Append rows exactly once per ``idempotency_key``.

        Files are written to a hidden staging directory and then moved into the table. After a
        crash, a retry rewrites them if staging was incomplete, or else moves the remaining files.
        Unlike plain appends, calls with different keys may run concurrently.
        """
        self.recover()
        staging_dir = self.location / "_appends" / idempotency_key
        written_marker = staging_dir / "_WRITTEN"
        if not written_marker.exists():
            self._write(df, regroup, staging_dir, "overwrite")
            written_marker.touch()
        staging_dir.move_into(self.location, staging_dir.children(depth=2))
        self._mark_complete(self.location)

    def replace_partitions(
        self,
        df: DataFrame,
        regroup: RepartitionMode = RepartitionMode.BY_ROWS,
        extra_partitions: Iterable[str] = (),
    ) -> None:
        """Overwrite the partitions present in ``df``, plus ``extra_partitions``, with ``df``.

        ``df`` may read from this table. Other partitions are left unchanged.
        """
        self._replace_entries(map(self._folder_name, extra_partitions), df, regroup)

    def replace_matching(self, keys_df: DataFrame, df: DataFrame) -> None:
        """Replace the rows that match ``keys_df`` with ``df`` in an unpartitioned table.

        Only files with a matching row are rewritten. They are located by key hash, and only their
        rows are compared on the full key. ``keys_df`` may have duplicates and is evaluated twice.
        """
        self.recover()
        key_hash = row_hash(keys_df.columns).alias("hash")
        stored_hashes_df = self.read_with_partition().select(
            key_hash, "_metadata.file_name"
        )
        matched_df = stored_hashes_df.join(
            keys_df.select(key_hash).distinct(), "hash", "semi"
        )
        file_names = [
            row.file_name for row in matched_df.select("file_name").distinct().collect()
        ]
        retained_df = self._read_entries(file_names).join(
            keys_df.distinct(), keys_df.columns, "anti"
        )
        self._replace_entries(
            file_names, retained_df.unionByName(df), RepartitionMode.NEVER
        )

    def upsert(self, df: DataFrame, key_columns: Sequence[str]) -> None:
        """Insert rows with new keys and replace existing rows with matching keys.

        The keys must determine the partition, so that only the partitions in ``df`` are read
        and rewritten. ``df`` is evaluated several times; persist it if it is expensive to compute.
        """
        self.recover()
        retained_df = (
            self.read_partitions(self.partitions_of(df))
            .alias("stored")
            .join(
                df.alias("new"),
                null_safe_join_condition("stored", "new", key_columns),
                "left_anti",
            )
        )
        self.replace_partitions(retained_df.unionByName(df), RepartitionMode.BY_BYTES)

    def files(self) -> DataFrame:
        """Return each non-empty file's partition, ``file_name``, ``size`` and ``row_count``."""
        return self._files_of(self.read_with_partition())

    def compact(self, small_file_bytes: int = SMALL_FILE_BYTES) -> set[str]:
        """Compact the small files left by appends and return the rewritten partitions or files.

        A partition is skipped if small files make up less than half of its bytes, so that a few
        late-arriving rows never trigger a rewrite of a large partition.
        """
        self.recover()
        files_df, size = self.files(), col("size")
        if self.layout.partition_by is None:
            small_files_df = files_df.where(size < small_file_bytes)
            files_to_compact = when(
                _is_fragmented(small_file_bytes), collect_list("file_name")
            )
            file_names, num_buckets = small_files_df.agg(
                files_to_compact, get_bucket_count(F.sum("row_count"))
            ).first()
            if file_names:
                compacted_df = self._read_entries(file_names).coalesce(num_buckets)
                self._replace_entries(file_names, compacted_df, RepartitionMode.NEVER)
            return set(file_names or ())
        is_mostly_small = 2 * F.sum(when(size < small_file_bytes, size)) >= F.sum(size)
        if partitions := self._days_where(
            files_df, _is_fragmented(small_file_bytes) & is_mostly_small
        ):
            self.replace_partitions(self.read_partitions(partitions))
        return partitions

    def _files_of(self, scan_df: DataFrame) -> DataFrame:
        file_name = col("_metadata.file_name")
        size = col("_metadata.file_size").alias("size")
        partition_columns = filter(None, [self.layout.partition_by])
        return scan_df.groupBy(*partition_columns, file_name, size).agg(
            count("*").alias("row_count")
        )

    def _days_where(self, files_df: DataFrame, condition: Column) -> set[str]:
        """Return the partitions whose files satisfy the aggregate ``condition``."""
        files_by_day = files_df.groupBy(col(self.layout.partition_by).alias("day"))
        return _collect_partition_names(
            files_by_day.agg(condition.alias("passes")).where("passes")
        )

    def _require_settled(self) -> None:
        if self._swap.is_unfinished():
            raise IncompleteSwapError(
                f"the table at {self.location.path} is being replaced; "
                "if that job was stopped, run it again"
            )

    def _read_entries(self, names: Iterable[str]) -> DataFrame:
        """Read the named partition directories, or the named files of an unpartitioned table."""
        if paths := [(self.location / name).path for name in names]:
            return self._open(paths).select(*self.layout.schema.names)
        return no_rows(self.spark, self.layout.schema)

    def _replace_entries(
        self, names: Iterable[str], df: DataFrame, regroup: RepartitionMode
    ) -> None:
        staging_dir = self._swap.new_draft()
        self._write(df, regroup, staging_dir)
        for name in set(names).difference(staging_dir.children()):
            (staging_dir / name).make_folder()
        self._swap.replace_entries(staging_dir)
        self._mark_complete(self.location)

    def _mark_complete(self, folder: Location) -> None:
        with swap_lock:
            if self.layout.partition_by and not folder.holds(self._folder_name("*")):
                # Other readers need at least one file to infer the schema from.
                empty_df = no_rows(self.spark, self.layout.schema).drop(
                    self.layout.partition_by
                )
                empty_df.write.parquet(
                    (folder / self._folder_name(_NULL_PARTITION)).path
                )
            (folder / COMPLETION_MARKER).touch()

    def _open(self, paths: list[str]) -> DataFrame:
        reader = self.spark.read.schema(self.layout.stored_schema)
        return reader.option("basePath", self.location.path).parquet(*paths)

    def _folder_name(self, partition: str) -> str:
        return f"{self.layout.partition_by}={partition}"

    def _partition_value(self) -> Column:
        partition_fn = self.layout.partition_value
        return partition_fn() if partition_fn else col(self.layout.partition_by)

    def _checked(self, df: DataFrame) -> DataFrame:
        expected = {
            (field.name, field.dataType.simpleString()) for field in self.layout.schema
        }
        actual = set(df.dtypes)
        if actual != expected:
            raise ValueError(
                f"rows do not fit the table at {self.location.path}: "
                f"missing {sorted(expected - actual)}, unexpected {sorted(actual - expected)}"
            )
        return df.select(*self.layout.schema.names)

    def _write(
        self,
        df: DataFrame,
        regroup: RepartitionMode,
        target: Location,
        mode: str = "errorifexists",
    ) -> None:
        apply_session_tuning(df.sparkSession)
        df = self._checked(df)
        partition_column = self.layout.partition_by
        if partition_column:
            df = (
                regrouped(df, self._partition_value(), regroup)
                .withColumn(partition_column, self._partition_value())
                .sortWithinPartitions(partition_column, *self.layout.cluster_by)
            )
        options = {
            "partitionOverwriteMode": "static",
            "maxRecordsPerFile": MAX_FILE_ROWS,
        }
        df.write.options(**options, **_PARQUET_WRITE_OPTIONS).parquet(
            target.path, mode, partitionBy=partition_column
        )


def create_scratch_table(
    spark: SparkSession, purpose: str, layout: TableLayout
) -> Table:
    """Create a scratch table, nested in its own directory to allow sibling tables."""
    return Table(create_scratch_folder(spark, purpose) / "table", layout)
