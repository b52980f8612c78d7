"""Mix sources according to target weights, using exact word budgets.

Each source's documents are ordered pseudo-randomly by hash, and prefix sums of their sizes locate
the cutoff where the source's budget runs out. A budget larger than the source is filled with full
epochs first. The hashes are uniform, so their leading bits split a source into balanced ranges
without sampling. Prefix sums over the range totals identify the range containing the cutoff, and
only that range is sorted and summed by hash to find the exact cutoff. Documents before it are
selected in full and those after it are skipped. The sums need only keys and sizes, so computing
them does not shuffle the text.

Uses only built-in Spark functions.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    ceil,
    coalesce,
    col,
    concat,
    count,
    count_if,
    explode,
    format_string,
    get,
    greatest,
    least,
    lit,
    pmod,
    regexp_count,
    regexp_substr,
    sequence,
    shiftright,
    spark_partition_id,
    struct,
    when,
    xxhash64,
    zeroifnull,
)

from flagfall.llm.frames import (
    WHITESPACE_PATTERN,
    WORD_PATTERN,
    settled,
    materialize_with_cleanup,
    unpack_doc,
)

# Gives every task several ranges, even when a single source holds all documents.
_RANGES_PER_TASK = 8

# Salt the join key to spread out skewed sources when there are too many sources to broadcast.
_NUM_SALT_BUCKETS = 1024


def _source_key() -> Column:
    """Build a non-null join key from ``source`` that sorts by code point, nulls last."""
    return coalesce(concat(lit("0"), "source"), lit("1")).alias("source_key")


def _exclusive_prefix_sum(group_cols: Sequence[str], order_col: str) -> Column:
    """Sum ``size`` over the preceding rows in the same group."""
    window = (
        Window.partitionBy(*group_cols)
        .orderBy(order_col)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    return F.sum("size").over(window) - col("size")


def _with_start_offset(
    df: DataFrame, group_cols: Sequence[str], order_col: str
) -> DataFrame:
    """Add ``start``, the sum of ``size`` over the preceding rows in the same group.

    Rows are ordered by partition and then by ``order_col``. Each partition is summed independently
    and offset by the totals of the preceding partitions, so this scales to groups of any size.
    """
    partition_cols = [*group_cols, "part"]
    materialized = settled(df.withColumn("part", spark_partition_id()), "parts")
    totals = materialized.groupBy(partition_cols).agg(F.sum("size").alias("size"))
    offsets = totals.select(
        *partition_cols, _exclusive_prefix_sum(group_cols, "part").alias("offset")
    )
    start = col("offset") + _exclusive_prefix_sum(partition_cols, order_col)
    return (
        materialized.join(offsets, partition_cols)
        .withColumn("start", start)
        .drop("part", "offset")
    )


def assign_cyclic_weights(docs: DataFrame, weights: Sequence[float]) -> DataFrame:
    """Assign each distinct ``source`` a ``weight`` from ``weights`` in round-robin order.

    Sources are sorted by code point, nulls last. Ranking is range-partitioned, so it scales to as
    many sources as there are documents.
    """
    sources = (
        docs.select("source", _source_key()).distinct().repartitionByRange("source_key")
    )
    ranked = _with_start_offset(sources.withColumn("size", lit(1)), [], "source_key")
    weight_index = (col("start") % len(weights)).cast("int")
    return ranked.select(
        "source", get(lit(list(map(float, weights))), weight_index).alias("weight")
    )


def _compute_target_words(sources: DataFrame, share: float, max_epochs: int) -> Column:
    """Compute each source's target word count, proportional to its weight up to the epoch cap.

    Each iteration redistributes the excess of capped sources to the others, which may cap more.
    """
    cap = max_epochs * col("source_size")
    weight = col("weight")
    words_per_weight, prev_num_capped = 0.0, None
    while True:
        is_capped = cap <= words_per_weight * weight
        num_capped, remaining_words, uncapped_weight = sources.agg(
            count_if(is_capped),
            share * F.sum("source_size") - F.sum(when(is_capped, cap).otherwise(0)),
            F.sum(when(~is_capped, weight)),
        ).first()
        if num_capped == prev_num_capped or not uncapped_weight:
            return least(cap, words_per_weight * weight)
        words_per_weight = max(words_per_weight, remaining_words / uncapped_weight)
        prev_num_capped = num_capped


def _compute_budgets(
    keys: DataFrame, weights: DataFrame, share: float, max_epochs: int
) -> DataFrame:
    """Compute each source's ``target``, split into full ``epochs`` and remaining words (``left``)."""
    is_valid_weight = col("weight").between(0, float("inf")) & (
        col("weight") != float("inf")
    )
    source_weights = (
        weights.where(is_valid_weight)
        .groupBy(_source_key())
        .agg(F.max("weight").alias("weight"))
    )
    sizes = keys.groupBy("source_key").agg(F.sum("size").alias("source_size"))
    sources = settled(
        sizes.join(source_weights, "source_key", "left").fillna(0, "weight"),
        "source-sizes",
    )
    budget = F.round("target").cast("long")
    epoch_size = greatest("source_size", lit(1))
    return (
        sources.withColumn("target", _compute_target_words(sources, share, max_epochs))
        .withColumns(
            {
                "epochs": call_function("div", budget, epoch_size),
                "left": budget % epoch_size,
            }
        )
        .drop("weight")
    )


def _narrow_budgets(
    budgets: DataFrame, keys: DataFrame, group_cols: list[str], bucket_col: str
) -> DataFrame:
    """Find the ``bucket_col`` value where each budget runs out, along with that bucket's row count
    (``rows``) and the budget remaining at its start (``left``)."""
    buckets = keys.groupBy(*group_cols, bucket_col).agg(
        F.sum("size").alias("size"), count("*").alias("rows")
    )
    budget_cols = [*group_cols, "source_size", "target", "epochs"]
    return (
        buckets.join(budgets.drop("rows"), group_cols)
        .withColumn("left", col("left") - _exclusive_prefix_sum(group_cols, bucket_col))
        .where(col("left") >= 0)
        .groupBy(budget_cols)
        .agg(F.max(struct(bucket_col, "rows", "left")).alias("last"))
        .select(*budget_cols, "last.*")
    )


def _compute_cutoffs(
    keyed_docs: DataFrame, weights: DataFrame, share: float, max_epochs: int
) -> DataFrame:
    """Return each source's budget and cutoff hash (``cut``), replicated for each of its salts."""
    range_cols = ["source_key", "range"]
    keys = settled(keyed_docs.drop("doc"), "keys")
    budgets = _compute_budgets(keys, weights, share, max_epochs)
    cutoff_ranges = settled(
        _narrow_budgets(budgets, keys, ["source_key"], "range"), "last-ranges"
    )
    cutoffs = _narrow_budgets(
        cutoff_ranges, keys.join(cutoff_ranges, range_cols, "semi"), range_cols, "draw"
    )
    salts = keys.select("source_key", "salt").distinct()
    return salts.join(
        cutoffs.withColumnRenamed("draw", "cut").drop("range"), "source_key"
    )


def _allocate_words(
    docs: DataFrame, weights: DataFrame, share: float, max_epochs: int, seed: int
) -> DataFrame:
    """Pack each row into ``doc`` and add ``size``, ``source_size``, ``target`` and ``taken``."""
    spark = docs.sparkSession
    size = col("size")
    doc_hash = col("draw")
    num_ranges = int(spark.conf.get("spark.sql.shuffle.partitions")) * _RANGES_PER_TASK
    range_id = shiftright(doc_hash, 64 - num_ranges.bit_length())
    keyed_docs = docs.select(
        struct("*").alias("doc"),
        _source_key(),
        xxhash64(lit(seed), "doc_id", "text").alias("draw"),
        zeroifnull(regexp_count("text", lit(WORD_PATTERN))).cast("long").alias("size"),
    ).withColumns({"range": range_id, "salt": pmod(range_id, lit(_NUM_SALT_BUCKETS))})
    cutoffs = materialize_with_cleanup(
        spark, lambda: _compute_cutoffs(keyed_docs, weights, share, max_epochs), "cuts"
    )
    joined = keyed_docs.join(cutoffs, ["source_key", "salt"])

    # Duplicate rows share a hash. If they tie at the cutoff, allocate the remaining words sequentially.
    has_cutoff_tie = (col("rows") > 1) & (col("left") > 0)
    with_offsets = joined.withColumn("start", lit(0))
    if not cutoffs.where(has_cutoff_tie).isEmpty():
        is_tied = has_cutoff_tie & (doc_hash == col("cut"))
        tied_rows = _with_start_offset(joined.where(is_tied), ["source_key"], "draw")
        with_offsets = with_offsets.where(~is_tied).unionByName(tied_rows)

    cutoff_words = least(size, greatest(lit(0), col("left") - col("start")))
    last_epoch_words = (
        when(doc_hash < col("cut"), size)
        .when(doc_hash > col("cut"), 0)
        .otherwise(cutoff_words)
    )
    return with_offsets.withColumn("taken", col("epochs") * size + last_epoch_words)


def plan_mixture(
    docs: DataFrame,
    weights: DataFrame,
    share: float = 1.0,
    max_epochs: int = 3,
    seed: int = 0,
) -> DataFrame:
    """Add ``size``, ``source_size``, the source's ``target`` and the allocated words (``taken``).

    Sizes are word counts. The total budget is ``share`` of all words, split across sources by
    ``weights`` (``source``, ``weight``). Each source is capped at ``max_epochs`` times its size,
    and the excess is redistributed. A source's allocated words, including repeats, sum exactly to
    its rounded target. The plan depends only on ``seed`` and the rows, not on their order or
    partitioning.

    Null is treated as a regular source. A source without a finite, positive weight contributes
    nothing, and one with multiple weights uses the largest. Null and empty texts have size 0.
    Duplicate rows are counted separately and are adjacent in the sampling order. Existing columns
    with the four output names are overwritten.
    """
    output_cols = {
        name: col(name) for name in ("size", "source_size", "target", "taken")
    }
    return unpack_doc(
        _allocate_words(docs, weights, share, max_epochs, seed), **output_cols
    )


def mix_sources(
    docs: DataFrame,
    weights: DataFrame,
    share: float = 1.0,
    max_epochs: int = 3,
    seed: int = 0,
) -> DataFrame:
    """Return the rows selected by :func:`plan_mixture`, once per ``epoch`` (1-based).

    In each source, the ``text`` at the budget cutoff is truncated after its last allocated word.
    Documents with no words are dropped. An existing ``epoch`` column is overwritten.
    """
    taken, size = col("taken"), col("size")
    selected = _allocate_words(docs, weights, share, max_epochs, seed).where(taken > 0)
    epochs = explode(sequence(lit(1), ceil(taken / size).cast("int")))
    remaining_words = taken - (col("epoch") - 1) * size
    prefix_pattern = format_string(
        rf"\A(?:{WHITESPACE_PATTERN}*+{WORD_PATTERN}+){{%d}}+", remaining_words
    )
    truncated_text = when(
        remaining_words < size, regexp_substr("doc.text", prefix_pattern)
    )
    return unpack_doc(
        selected.withColumn("epoch", epochs),
        text=coalesce(truncated_text, "doc.text"),
        epoch=col("epoch"),
    )
