"""Sources, sinks and triggers shared by all streaming jobs."""

from collections.abc import Callable, Mapping
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter
from pyspark.sql.types import StructType

from flagfall.session import run_concurrently, apply_session_tuning
from flagfall.sources.scratch import create_scratch_folder
from flagfall.sources.storage import Location
from flagfall.sources.tables import COMPLETION_MARKER

# Spark local property that holds the query ID, which is stable across restarts.
_QUERY_ID_KEY = "sql.streaming.queryId"

# Maximum total input size per micro-batch, which bounds how much data a job caches.
BATCH_BYTES = 16 * 2**30

BACKFILL_DELIVERIES = 3

# A file with a single row group cannot be split across tasks, so backfills write small files.
DELIVERY_FILE_ROWS = 250_000


class ManagedTableSourceError(ValueError):
    """Raised when a table managed by this library is used as a streaming source."""


def read_file_stream(
    inbox: Location, schema: StructType, batch_bytes: int = BATCH_BYTES
) -> DataFrame:
    """Read the Parquet files under ``inbox`` recursively as a stream.

    The source directory must be append-only. Tables managed by this library are rejected because
    maintenance rewrites their files, which the stream would reprocess as new rows.
    """
    marker_globs = (f"{prefix}{COMPLETION_MARKER}" for prefix in ("", "*/", "*/*/"))
    if inbox.parent.holds(COMPLETION_MARKER) or any(map(inbox.holds, marker_globs)):
        raise ManagedTableSourceError(
            f"{inbox.path} belongs to a table whose files may be rewritten"
        )
    reader = (
        apply_session_tuning(inbox.spark)
        .readStream.schema(schema)
        .option("maxBytesPerTrigger", batch_bytes)
    )
    return reader.option("recursiveFileLookup", True).parquet(inbox.path)


def batch_sink(
    stream: DataFrame, write_fn: Callable[[DataFrame, str], None], checkpoint: Location
) -> DataStreamWriter:
    """Call ``write_fn`` with each micro-batch's new or updated rows and an idempotency token.

    The token is unique across queries and batches and stays the same when a batch is replayed after
    a restart, so it can be passed to :meth:`flagfall.sources.tables.Table.append_once`.
    """

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        query_id = batch_df.sparkSession.sparkContext.getLocalProperty(_QUERY_ID_KEY)
        write_fn(batch_df, f"{query_id}-{batch_id}")

    apply_session_tuning(stream.sparkSession)
    writer = stream.writeStream.outputMode("update").option(
        "checkpointLocation", checkpoint.path
    )
    return writer.foreachBatch(write_batch)


def run_available_now(writer: DataStreamWriter) -> None:
    """Process all data that has arrived since the last checkpoint, then stop."""
    writer.trigger(availableNow=True).start().awaitTermination()


def backfill(
    tables: Mapping[str, tuple[Location, StructType]],
    job: Callable[[Mapping[str, DataFrame], Location], DataStreamWriter],
    deliveries: int = BACKFILL_DELIVERIES,
) -> None:
    """Run a streaming job over all rows of existing tables.

    ``job`` receives one stream per table and a checkpoint location. Regardless of size, the tables
    are first copied to a staging directory to isolate the job from table maintenance. The staged
    files are moved to an inbox in ``deliveries`` increments, and after each one the job resumes
    from its checkpoint and processes the new files.
    """
    spark = next(iter(tables.values()))[0].spark
    work_dir = create_scratch_folder(spark, "backfill")
    staging_dir = work_dir / "waiting"
    inbox = work_dir / "inbox"

    def prepare_stream(name: str) -> DataFrame:
        location, schema = tables[name]
        source_df = (
            spark.read.schema(schema)
            .option("recursiveFileLookup", True)
            .parquet(location.path)
        )
        if row_count := source_df.count():
            rows_per_file = min(max(row_count // deliveries, 1), DELIVERY_FILE_ROWS)
            writer = source_df.write.option("maxRecordsPerFile", rows_per_file)
            writer.parquet((staging_dir / name).path)
        (inbox / name).make_folder()
        return read_file_stream(inbox / name, schema)

    streams = run_concurrently(
        spark, *[partial(prepare_stream, name) for name in tables]
    )
    writer = job(dict(zip(tables, streams)), work_dir / "checkpoint")
    staged_files = {name: (staging_dir / name).children() for name in tables}
    for delivery_index in range(deliveries):
        for name, files in staged_files.items():
            # Keep adjacent files together so that each delivery touches few date partitions.
            start, stop = (
                len(files) * i // deliveries
                for i in (delivery_index, delivery_index + 1)
            )
            (staging_dir / name).move_into(inbox / name, files[start:stop])
        run_available_now(writer)
