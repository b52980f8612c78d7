"""Scratch storage that survives executor loss.

All data is stored under the shared directory configured in ``spark.checkpoint.dir``.
"""

import tempfile
import uuid
from collections.abc import Callable, Iterator
from contextlib import ExitStack, contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

from flagfall.session import apply_session_tuning
from flagfall.sources.storage import Location

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"

_current_scope: ContextVar[ExitStack | None] = ContextVar("scratch_scope", default=None)


def _get_scratch_root(spark: SparkSession) -> Location:
    sc = spark.sparkContext
    checkpoint_dir = spark.conf.get(CHECKPOINT_DIR_KEY, None) or sc.getCheckpointDir()
    if not checkpoint_dir:
        if sc.master.partition("[")[0] != "local":
            raise RuntimeError(
                f"set {CHECKPOINT_DIR_KEY} to a folder that all executors share"
            )
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="flagfall-"))
        checkpoint_dir = sc.getCheckpointDir()
    return Location(spark, checkpoint_dir)


@contextmanager
def scratch_scope() -> Iterator[None]:
    """Delete the scratch directories created by a block or decorated job when it exits.

    DataFrames that read from them must not be used afterwards.
    """
    with ExitStack() as scope:
        scope.callback(_current_scope.reset, _current_scope.set(scope))
        yield


def create_scratch_folder(spark: SparkSession, purpose: str) -> Location:
    """Create an empty directory that is deleted when the enclosing :func:`scratch_scope` exits,
    or at application exit if there is no scope."""
    scratch_root = _get_scratch_root(spark)
    name = f"{purpose}-{uuid.uuid4().hex}"
    if (scope := _current_scope.get()) is None:
        return scratch_root.new_subfolder(name)
    return scope.enter_context(scratch_root.temporary_subfolder(name))


def _write_and_reload(folder: Location, rows: DataFrame) -> DataFrame:
    path = (folder / "rows").path
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def materialize(rows: DataFrame, purpose: str) -> DataFrame:
    """Write ``rows`` to a scratch table and read them back, truncating their lineage.

    Unlike a checkpoint, the result is columnar and has size statistics, so downstream steps can
    prune it and Spark can tell whether it is small enough to broadcast.
    """
    return _write_and_reload(create_scratch_folder(rows.sparkSession, purpose), rows)


def staged_result(
    spark: SparkSession, build_fn: Callable[[], DataFrame], purpose: str
) -> DataFrame:
    """Materialize the result of ``build_fn``, then delete its intermediate scratch tables."""
    folder = create_scratch_folder(spark, purpose)
    with scratch_scope():
        return _write_and_reload(folder, build_fn())


@contextmanager
def persisted(rows: DataFrame) -> Iterator[DataFrame]:
    """Cache ``rows`` within a block. Lineage is preserved, so lost partitions are recomputed.

    The cache is populated eagerly so that Spark plans the block's jobs using its actual size.
    """
    apply_session_tuning(rows.sparkSession)
    rows.persist()
    try:
        rows.count()
        yield rows
    finally:
        rows.unpersist()
