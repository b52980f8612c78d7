"""Skew-tolerant joins against lookup tables whose size is only known at runtime."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, explode, lit, pmod, sequence

MAX_BROADCAST_ROWS = 500_000

# Replication factor for a lookup table that is too large to broadcast.
NUM_SALT_BUCKETS = 64


def join_lookup(
    df: DataFrame, table: DataFrame, table_row_count: int, on: Column, salt_by: Column
) -> DataFrame:
    """Left-join ``df`` to a narrow lookup ``table`` with ``table_row_count`` rows.

    A small table is broadcast. A larger one uses a salted join, with the salt derived from
    ``salt_by``, to distribute the rows of a hot key across tasks.
    """
    if table_row_count <= MAX_BROADCAST_ROWS:
        return df.join(broadcast(table), on, "left")
    salted = table.withColumn(
        "_salt", explode(sequence(lit(0), lit(NUM_SALT_BUCKETS - 1)))
    )
    salt_matches = pmod(F.hash(salt_by), lit(NUM_SALT_BUCKETS)) == col("_salt")
    return df.join(salted.hint("merge"), on & salt_matches, "left").drop("_salt")
