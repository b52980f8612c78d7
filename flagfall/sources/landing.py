"""The landing zone, where monthly files are stored under ``taxi_type=T/year=YYYY/month=MM/``.

File listings are always DataFrames: both listing directories and reading files run in Spark tasks.
"""

import math
import re
from collections.abc import Callable, Mapping
from dataclasses import dataclass, field
from functools import partial
from itertools import takewhile

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, explode, floor, isnotnull, lit, sequence
from pyspark.sql.pandas.types import to_arrow_schema

from flagfall.functions.paths import padded_month
from flagfall.operators.standardize import (
    ALIGNED_FIELDS,
    TEXT_COLUMNS,
    parse_text_fields,
)
from flagfall.schemas import (
    BOOLEAN,
    SOURCE_TO_BRONZE_COLUMNS,
    LONG,
    SLICE_COLUMNS,
    STRING,
    extend_schema,
    build_schema,
)
from flagfall.session import break_codegen_stage
from flagfall.sources import file_tasks
from flagfall.sources.scratch import create_scratch_folder
from flagfall.sources.storage import Location
from flagfall.sources.swap import DirectorySwap

ALL_FILES_GLOB = "**"
PARQUET_FILES_GLOB = "**.parquet"

# Approximate maximum number of decoded rows that a task holds in memory.
BATCH_ROWS = 50_000

# Files larger than this are split across tasks.
PART_BYTES = 64 * 2**20

# Estimated cost of opening a file, as the number of bytes that could be decoded in the same time.
_OPEN_COST_BYTES = 64 * 2**10

# Directories are listed one level at a time down to the month level, to parallelize the listing.
_MONTH_DEPTH = len(SLICE_COLUMNS)

# Maps Hadoop S3A config keys to the equivalent Arrow S3 file system options.
_S3_SETTINGS = {
    "fs.s3a.endpoint": "endpoint_override",
    "fs.s3a.endpoint.region": "region",
    "fs.s3a.access.key": "access_key",
    "fs.s3a.secret.key": "secret_key",
    "fs.s3a.session.token": "session_token",
}

_PARTITION_COLUMN_TYPES = {"taxi_type": STRING, "year": LONG, "month": LONG}

# Decoder output: schema-aligned rows, plus one row with ``error`` set per unreadable file split.
DECODED_SCHEMA = extend_schema(
    ALIGNED_FIELDS,
    file_path=STRING,
    has_slice=BOOLEAN,
    **_PARTITION_COLUMN_TYPES,
    error=STRING,
    stands_for=LONG,
)


def _build_decoder(batch_rows: int, inspect: bool) -> file_tasks.ParquetDecoder:
    return file_tasks.ParquetDecoder(
        to_arrow_schema(DECODED_SCHEMA),
        SOURCE_TO_BRONZE_COLUMNS,
        TEXT_COLUMNS,
        batch_rows,
        inspect,
    )


def _decode_files(files_df: DataFrame, read_fn: Callable) -> DataFrame:
    return break_codegen_stage(
        parse_text_fields(files_df.mapInArrow(read_fn, DECODED_SCHEMA))
    )


def _file_metadata_columns() -> list[Column]:
    """Return the columns that are computed once per file and copied to each of its rows."""
    return [
        col("file_path"),
        isnotnull("taxi_type").alias("has_slice"),
        *map(col, SLICE_COLUMNS),
    ]


def _glob_to_regex(pattern: str) -> str:
    wildcards = {"**/": "(?:.*/)?", "**": ".*", "*": "[^/]*", "?": "[^/]"}
    tokens = re.split(r"(\*\*/?|\*|\?)", pattern)
    return (
        r"(?s)\A"
        + "".join(wildcards.get(token, re.escape(token)) for token in tokens)
        + r"\z"
    )


def _repartition_by_size(objects_df: DataFrame) -> DataFrame:
    """Rebalance the objects so that each task processes a similar number of bytes."""
    return objects_df.hint("rebalance", "file_path")


def get_storage_options(spark: SparkSession, uri: str) -> dict[str, str]:
    """Return the session's endpoint and credentials for ``uri`` as Arrow file system options."""
    hadoop_conf = spark.sparkContext._jsc.hadoopConfiguration()
    option_map = _S3_SETTINGS if uri.startswith(("s3:", "s3a:")) else {}
    return {
        option: value
        for key, option in option_map.items()
        if (value := hadoop_conf.get(key))
    }


def inspect_objects(objects_df: DataFrame) -> DataFrame:
    """Like :meth:`LandingFolder.decode`, but in inspect mode on files in a ``content`` column."""
    files_df = _repartition_by_size(
        objects_df.select(*_file_metadata_columns(), "content")
    )
    return _decode_files(
        files_df, _build_decoder(BATCH_ROWS, inspect=True).read_objects
    )


def describe_objects(objects_df: DataFrame) -> DataFrame:
    """Return one row per column of each readable Parquet file in the ``content`` column."""
    return _repartition_by_size(objects_df).mapInArrow(
        file_tasks.describe_objects,
        "updated_at timestamp_ntz, column_name string, arrow_type string, row_count long",
    )


@dataclass(frozen=True)
class LandingFolder:
    """A landing directory. Every ``file_path``, ``folder`` and glob pattern is relative to it.

    Every file in it is treated as fully landed; in-progress writes and downloads are staged in a
    sibling directory. Tasks access it using the session's S3 settings and ``storage_options``, the
    arguments of the PyArrow file system for its URI scheme.
    """

    location: Location
    batch_rows: int = BATCH_ROWS
    part_bytes: int = PART_BYTES
    storage_options: Mapping[str, object] = field(default_factory=dict, repr=False)

    @property
    def swap(self) -> DirectorySwap:
        return DirectorySwap(self.location, _MONTH_DEPTH)

    def store(self, folder: Location | None = None) -> file_tasks.FileStore:
        """Return a task-side store for this or another same-storage folder, created if missing."""
        folder = folder or self.location
        if not folder.exists():
            folder.make_folder()
        uri = folder.uri()
        return file_tasks.FileStore(
            uri, get_storage_options(folder.spark, uri) | self.storage_options
        )

    @property
    def _cores(self) -> int:
        return self.location.spark.sparkContext.defaultParallelism

    def find(self, pattern: str = ALL_FILES_GLOB) -> DataFrame:
        """List the ``file_path`` and ``size`` of files matching a glob, including empty files.

        ``*`` and ``?`` match within one path segment; ``**`` matches any number of segments. Only
        the directory prefix before the pattern's first wildcard is listed.
        """
        if not self.location.exists():
            raise FileNotFoundError(f"no landing folder at {self.location.path}")
        prefix_segments = list(
            takewhile(
                lambda segment: not re.search(r"[*?]", segment), pattern.split("/")[:-1]
            )
        )
        entries_df = self.location.spark.range(1, numPartitions=1).select(
            lit("/".join([*prefix_segments, ""])).alias("file_path"),
            lit(True).alias("is_folder"),
        )
        for _ in range(len(prefix_segments), _MONTH_DEPTH):
            entries_df = self._expand(entries_df, recursive=False).repartition(
                self._cores, "file_path"
            )
        return self._files_below(entries_df).where(
            col("file_path").rlike(_glob_to_regex(pattern))
        )

    def files_in(self, folders_df: DataFrame) -> DataFrame:
        """Recursively list the ``file_path`` and ``size`` of files under each row's ``folder``."""
        entries_df = folders_df.select(
            col("folder").alias("file_path"), lit(True).alias("is_folder")
        )
        return self._files_below(entries_df.repartition(self._cores, "file_path"))

    def _files_below(self, entries_df: DataFrame) -> DataFrame:
        return (
            self._expand(entries_df, recursive=True)
            .where("NOT is_folder")
            .drop("is_folder")
        )

    def _expand(self, entries_df: DataFrame, recursive: bool) -> DataFrame:
        expand_fn = partial(file_tasks.expand_folders, self.store(), recursive)
        return entries_df.mapInArrow(
            expand_fn, "file_path string, is_folder boolean, size long"
        )

    def decode(self, files_df: DataFrame) -> DataFrame:
        """Decode the listed files, each with its own schema, into ``DECODED_SCHEMA`` rows.

        ``files_df`` has each file's ``file_path``, ``size`` and partition values. Large files are
        split across tasks on row group boundaries, so nothing is decoded twice.
        """
        total_cost_bytes = (
            files_df.agg(F.sum(col("size") + _OPEN_COST_BYTES)).first()[0] or 0
        )
        splits_df = (
            files_df.withColumn("parts", floor(col("size") / self.part_bytes) + 1)
            .select(*_file_metadata_columns(), "parts")
            .withColumn("part", explode(sequence(lit(0), col("parts") - 1)))
            .repartition(max(self._cores, math.ceil(total_cost_bytes / PART_BYTES)))
        )
        decoder = _build_decoder(self.batch_rows, inspect=False)
        return _decode_files(splits_df, partial(decoder.read_parts, self.store()))

    def store_objects(self, objects_df: DataFrame) -> None:
        """Write each row's ``content`` to its ``file_path``, always within this directory."""
        write_fn = partial(file_tasks.store_objects, self.store())
        files_df = _repartition_by_size(objects_df.select("file_path", "content"))
        files_df.mapInArrow(write_fn, "file_path string").write.format("noop").mode(
            "append"
        ).save()

    def store_months(self, df: DataFrame, replace: bool) -> None:
        """Write ``df`` partitioned by ``taxi_type``, ``year`` and ``month``.

        With ``replace``, those partitions are overwritten. Other partitions are never modified.
        """
        staging_dir = self.swap.new_draft()
        df.withColumn("month", padded_month()).write.parquet(
            staging_dir.path, partitionBy=list(SLICE_COLUMNS)
        )
        if replace:
            self.swap.replace_entries(staging_dir)
        else:
            staging_dir.move_into(self.location, staging_dir.children(_MONTH_DEPTH + 1))

    def count_rows(self, folders: list[str]) -> DataFrame:
        """Return the ``row_count`` of each given month folder. All its files must be readable."""
        return (
            self.location.spark.read.schema(build_schema(**_PARTITION_COLUMN_TYPES))
            .option("basePath", self.location.path)
            .parquet(*[(self.location / folder).path for folder in folders])
            .groupBy(*SLICE_COLUMNS)
            .agg(count("*").alias("row_count"))
        )


def create_scratch_landing(spark: SparkSession) -> LandingFolder:
    """Create an empty scratch landing directory, nested to allow a sibling staging directory."""
    location = create_scratch_folder(spark, "landing") / "files"
    location.make_folder()
    return LandingFolder(location)
