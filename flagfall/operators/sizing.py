"""Scale the partition count with the row count when grouping or joining on nearly unique keys.

Spark shuffles into a fixed number of partitions and can only coalesce them, so memory use per task
would otherwise grow with the table.
"""

import math
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col

from flagfall.functions.keys import row_hash

TASK_ROWS = 250_000

# Expected sample count for a key with enough rows to fill one task.
_SAMPLES_PER_TASK = 100


def _has_hot_key(df: DataFrame, keys: Sequence[str]) -> Column:
    """Flag rows whose key fills about a task or more. There is at most one such key per task."""
    key_hash = row_hash(keys)
    sampled = df.select(*keys).sample(min(_SAMPLES_PER_TASK / TASK_ROWS, 1.0), seed=0)
    hot_keys = (
        sampled.groupBy(key_hash)
        .count()
        .where(col("count") >= _SAMPLES_PER_TASK)
        .collect()
    )
    return key_hash.isin([row[0] for row in hot_keys])


def apply_in_sized_partitions(
    transform: Callable[..., DataFrame], keys: Sequence[str], *tables: DataFrame
) -> DataFrame:
    """Apply ``transform(*tables)``, which must only combine rows with equal ``keys``.

    Each task gets about ``TASK_ROWS`` rows of the first table. Hot keys use Spark's default plan,
    which partially aggregates them before the shuffle. The tables are read several times, so they
    should be materialized. Avoid floating-point keys, which cause an extra shuffle.
    """
    num_partitions = math.ceil(tables[0].count() / TASK_ROWS)
    if num_partitions <= tables[0].sparkSession.sparkContext.defaultParallelism:
        return transform(*tables)
    is_hot = _has_hot_key(tables[0], keys)
    non_hot_result = transform(
        *[table.where(~is_hot).repartition(num_partitions, *keys) for table in tables]
    )
    return non_hot_result.union(transform(*[table.where(is_hot) for table in tables]))
