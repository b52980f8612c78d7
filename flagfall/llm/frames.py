"""DataFrame helpers shared by the corpus operators."""

import threading
from collections import Counter
from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, coalesce, lit, struct, when, xxhash64

from flagfall.sources.scratch import materialize, staged_result

# A word is a run of characters other than ASCII whitespace.
WHITESPACE_PATTERN = r"[\x20\x09-\x0D]"
WORD_PATTERN = r"[^\x20\x09-\x0D]+"

# Key for joining results back to their documents.
DOCUMENT_KEY = ["doc_order", "text_hash"]

_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
_switching = threading.Lock()
_steps_running = Counter()


@contextmanager
def _enable_shuffle_cleanup(spark: SparkSession) -> Iterator[None]:
    """Enable shuffle file cleanup while any thread is in this context, unless user-configured."""
    with _switching:
        if (
            manages_conf := spark in _steps_running
            or spark.conf.get(_SHUFFLE_CLEANUP_CONF, None) is None
        ):
            spark.conf.set(_SHUFFLE_CLEANUP_CONF, True)
            _steps_running[spark] += 1
    try:
        yield
    finally:
        with _switching:
            if manages_conf and _steps_running[spark] == 1:
                spark.conf.unset(_SHUFFLE_CLEANUP_CONF)
                del _steps_running[spark]
            elif manages_conf:
                _steps_running[spark] -= 1


def settled(df: DataFrame, purpose: str) -> DataFrame:
    """Materialize ``df`` in the shared scratch directory and clean up its shuffle files.

    Downstream steps, including retries after executor loss, read the materialized data. A job
    therefore needs local disk only for its largest step, not for all steps combined.
    """
    with _enable_shuffle_cleanup(df.sparkSession):
        return materialize(df, purpose)


def materialize_with_cleanup(
    spark: SparkSession, build_df: Callable[[], DataFrame], purpose: str
) -> DataFrame:
    """Materialize the result of ``build_df``, then delete the intermediate tables it created."""
    with _enable_shuffle_cleanup(spark):
        return staged_result(spark, build_df, purpose)


def document_key(docs: DataFrame) -> list[Column]:
    """Return the ``DOCUMENT_KEY`` columns for ``docs``. The key sorts by ``doc_id``, nulls last.

    It is never null, and distinguishes different texts with the same ID or a null ID.
    """
    doc_order = coalesce(docs["doc_id"].cast("long"), lit(2**63 - 1))
    return [doc_order.alias("doc_order"), xxhash64(docs["text"]).alias("text_hash")]


def join_results(docs: DataFrame, results: DataFrame) -> DataFrame:
    """Pack each row of ``docs`` into a ``doc`` struct and left join ``results``.

    ``results`` must have one row per ``DOCUMENT_KEY``. The struct prevents name collisions between
    the caller's columns and the operator's; :func:`unpack_doc` flattens it again.
    """
    packed = docs.select(*document_key(docs), struct("*").alias("doc"))
    return packed.join(results, DOCUMENT_KEY, "left")


def unpack_doc(df: DataFrame, **output_cols: Column) -> DataFrame:
    """Flatten the ``doc`` struct, replacing or appending the columns given in ``output_cols``."""
    field_names = df.schema["doc"].dataType.names
    doc_cols = {name.lower(): F.col("doc")[name].alias(name) for name in field_names}
    return df.select(
        *(
            doc_cols | {name: col.alias(name) for name, col in output_cols.items()}
        ).values()
    )


def deterministic_sample(df: DataFrame, key: str, limit: int) -> DataFrame:
    """Sample up to ``limit`` rows by the hash of ``key``, so that reruns select the same rows."""
    return df.orderBy(xxhash64(key), key).limit(limit)


def sample_labelled_texts(
    docs: DataFrame, labels: DataFrame, label_cols: list[str], limit: int
) -> DataFrame:
    """Return ``doc_id``, ``text`` and the 0/1 ``label_cols`` of up to ``limit`` labelled documents.

    Null labels, conflicting labels and labels with no matching document are dropped. If an ID has
    several texts, the lexicographically greatest is used.
    """
    consistent_labels = [
        when(F.min(name) == F.max(name), F.min(name).cast("int")) for name in label_cols
    ]
    valid_labels = (
        labels.groupBy("doc_id")
        .agg(*consistent_labels)
        .toDF("doc_id", *label_cols)
        .dropna()
    )
    sample = deterministic_sample(
        valid_labels.join(docs.select("doc_id"), "doc_id", "semi"), "doc_id", limit
    )
    texts = docs.select("doc_id", "text").join(broadcast(sample), "doc_id")
    return texts.groupBy("doc_id", *label_cols).agg(F.max("text").alias("text"))
