"""Spark session setup for command-line runs, and helpers that work with any session."""

import threading
import uuid
from collections.abc import Callable, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextvars import copy_context
from typing import TypeVar
from weakref import WeakSet

from pyspark import SparkConf, inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count

Result = TypeVar("Result")

# Job results do not depend on Spark settings. For performance, jobs rely on adaptive query
# execution to handle skewed keys and dates, and to choose broadcast joins from runtime statistics.
DEFAULT_SETTINGS = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.ui.enabled": "false",
}

_TUNING = {
    # The default coalesces 1 MB of rows into one task, even if it has to write hundreds of files.
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "4k",
    # Without this, every shuffle partition is cached separately, no matter how small it is.
    "spark.sql.optimizer.canChangeCachedPlanOutputPartitioning": "true",
    # Streaming state is never evicted, and the default state store would keep it all on the heap.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}

_tuning = threading.Lock()
_tuned_sessions = WeakSet()


def build_session(
    app_name: str, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session with the library defaults, overridden by ``settings``."""
    conf = SparkConf().setAll(list({**DEFAULT_SETTINGS, **(settings or {})}.items()))
    return apply_session_tuning(
        SparkSession.builder.appName(app_name).config(conf=conf).getOrCreate()
    )


def apply_session_tuning(spark: SparkSession) -> SparkSession:
    """Apply table and streaming tuning settings that are not already set, and return the session.

    Settings are applied once and never reverted, so concurrent jobs see the same configuration.
    """
    with _tuning:
        if spark not in _tuned_sessions:
            # By default, Spark runs one listing task per directory. One per core is faster.
            num_tasks = max(spark.sparkContext.defaultParallelism, 8)
            listing_conf = {
                "spark.sql.sources.parallelPartitionDiscovery.parallelism": num_tasks
            }
            for key, value in (_TUNING | listing_conf).items():
                if spark.conf.get(key, None) is None:
                    spark.conf.set(key, value)
            _tuned_sessions.add(spark)
    return spark


def break_codegen_stage(df: DataFrame) -> DataFrame:
    """Insert a whole-stage codegen boundary without changing the data.

    Spark fuses adjacent operators into one method. The JVM does not JIT-compile methods over
    8,000 bytes, so they run at a third of the speed. Observing a count is the cheapest operation
    that Spark does not fuse.
    """
    return df.observe(f"rows-{uuid.uuid4().hex}", count("*"))


def run_concurrently(spark: SparkSession, *jobs: Callable[[], Result]) -> list[Result]:
    """Run independent Spark jobs concurrently, waiting for all of them before raising any error."""
    wrapped_jobs = [inheritable_thread_target(spark)(job) for job in jobs]
    with ThreadPoolExecutor() as pool:
        futures = [pool.submit(copy_context().run, job) for job in wrapped_jobs]
    return [future.result() for future in futures]
