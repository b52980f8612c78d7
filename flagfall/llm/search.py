"""Exact top-k inner product search, using branch and bound over vectors in columnar layout.

This follows BOND (de Vries, Mamoulis, Nes and Kersten, 2002). Scores are accumulated one block of
dimensions at a time. The unread dimensions can add at most the product of the two remaining norms,
so candidates that can no longer reach the k-th best score are pruned and the rest are compacted.

Spark pairs every query block with every candidate block and merges the per-block top-k results.
Nothing is broadcast, so both sides may be of any size.
"""

import math
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    desc,
    explode,
    floor,
    forall,
    isnotnull,
    least,
    lit,
    pmod,
    row_number,
    sequence,
    transform,
    when,
    xxhash64,
)

from flagfall.llm.arrays import RaggedArray
from flagfall.llm.frames import settled

BLOCK_DIMENSIONS = 16

# Widens the bounds by far more than the rounding error of the norms.
_BOUND_TOLERANCE_FACTOR = 1 + 1e-9

_INT64_INFO = np.iinfo(np.int64)


def quantize(vector: Column | str, scale: float) -> Column:
    """Convert each component ``x`` to the integer ``floor(scale * x)``, or null if not finite."""

    def quantize_component(x: Column) -> Column:
        return when(F.abs(x) < math.inf, floor(x.cast("double") * scale))

    return transform(vector, quantize_component)


def _compute_suffix_norms(columns: np.ndarray) -> np.ndarray:
    """For each block of dimensions, compute the norm of all dimensions after it."""
    starts = range(0, len(columns), BLOCK_DIMENSIONS)
    squared_norms = np.add.reduceat(columns.astype(float) ** 2, starts)
    shifted = np.concatenate([squared_norms[1:], np.zeros_like(squared_norms[:1])])
    return np.sqrt(shifted[::-1].cumsum(axis=0)[::-1])


class ColumnarVectors:
    """Vectors in columnar layout, with dimensions sorted by descending sum of squares."""

    def __init__(self, vectors: np.ndarray):
        self._order = np.argsort(
            -(vectors.astype(float) ** 2).sum(axis=0), kind="stable"
        )
        self._columns = np.ascontiguousarray(vectors.T[self._order])
        self._remaining = _compute_suffix_norms(self._columns) * _BOUND_TOLERANCE_FACTOR

    def contenders(self, query: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the unpruned row indices, a superset of the top ``k``, and their exact scores."""
        query, columns = query[self._order], self._columns
        rows = np.arange(columns.shape[1])
        scores = np.zeros(columns.shape[1], columns.dtype)
        active, threshold = slice(None), -math.inf
        for block, query_norm in enumerate(_compute_suffix_norms(query)):
            start = block * BLOCK_DIMENSIONS
            stop = (block + 1) * BLOCK_DIMENSIONS
            scores += query[start:stop] @ columns[start:stop, active]
            if len(rows) <= k:
                continue
            top_k = np.argpartition(scores, -k)[-k:]
            exact_scores = scores[top_k] + query[stop:] @ columns[stop:, rows[top_k]]
            threshold = max(threshold, exact_scores.min())
            keep_mask = (
                query_norm * self._remaining[block, active] >= threshold - scores
            )
            # Gathering costs more than scanning, so only compact if at least half the rows drop.
            if 2 * np.count_nonzero(keep_mask) <= len(rows):
                active = rows = rows[keep_mask]
                scores = scores[keep_mask]
        return rows, scores


def _to_padded_matrices(*columns: pa.ChunkedArray) -> list[np.ndarray]:
    """Zero-pad both vector columns to one width, in a dtype that keeps inner products exact."""
    arrays = [RaggedArray.from_arrow(column) for column in columns]
    width = max(arr.lengths.max(initial=1) for arr in arrays)
    max_score = width * math.prod(
        abs(arr.values.astype(float)).max(initial=1) for arr in arrays
    )
    matrices = [np.zeros((len(arr), width), np.int64) for arr in arrays]
    for matrix, arr in zip(matrices, arrays):
        matrix[np.arange(width) < arr.lengths[:, None]] = arr.values
    return [
        matrix.astype(float if max_score < 2**52 else object) for matrix in matrices
    ]


def _search_blocks(k: int, queries: pa.Table, candidates: pa.Table) -> pa.Table:
    candidates = candidates.sort_by("vec_id")
    ids = candidates["vec_id"].to_numpy()
    query_ids = queries["vec_id"].to_numpy()
    query_matrix, candidate_matrix = _to_padded_matrices(
        queries["vector"], candidates["vector"]
    )
    index = ColumnarVectors(candidate_matrix)
    results = [np.empty((3, 0), np.int64)]
    self_match_counts = np.searchsorted(ids, query_ids, "right") - np.searchsorted(
        ids, query_ids
    )
    for query_row, vector in enumerate(query_matrix):
        rows, scores = index.contenders(vector, k + self_match_counts[query_row])
        best = np.argsort(-scores, kind="stable")
        best = best[ids[rows[best]] != query_ids[query_row]][:k]
        clamped_scores = np.clip(scores[best], _INT64_INFO.min, _INT64_INFO.max).astype(
            np.int64
        )
        results.append(
            np.stack([np.full(len(best), query_row), ids[rows[best]], clamped_scores])
        )
    query_rows, match_ids, scores = np.concatenate(results, axis=1)
    keys = {
        "query_id": query_ids[query_rows],
        "row_hash": queries["row_hash"].take(query_rows),
    }
    return pa.table(keys | {"vec_id": match_ids, "score": scores})


def _assign_blocks(vectors: DataFrame, block_rows: int) -> tuple[DataFrame, int]:
    """Return the deduplicated valid rows, with ``copies`` and ``block``, and the block count."""
    if dict(vectors.dtypes)["vector"] in ("array<float>", "array<double>"):
        raise TypeError("vectors must hold integers; convert them with quantized()")
    typed = vectors.select(
        col("vec_id").cast("long"), col("vector").cast("array<long>")
    )
    valid = typed.where(isnotnull("vec_id") & forall("vector", lambda x: x.isNotNull()))
    rows = settled(
        valid.groupBy("vec_id", "vector").agg(count("*").alias("copies")), "vectors"
    )
    n_blocks = max(1, math.ceil(rows.count() / block_rows))
    row_hash = xxhash64("vec_id", "vector")
    return (
        rows.withColumns({"row_hash": row_hash, "block": pmod(row_hash, n_blocks)}),
        n_blocks,
    )


def search_top_k(
    queries: DataFrame,
    candidates: DataFrame,
    k: int,
    block_queries: int = 8192,
    block_candidates: int = 16_384,
) -> DataFrame:
    """Return each query's top ``k`` as ``query_id``, 1-based ``rank``, ``vec_id`` and ``score``.

    Both inputs need a ``vec_id`` and an integer ``vector``, which keeps scores and ties exact;
    other columns are ignored. Ties go to the smaller id, and a query never matches its own id. Rows
    with a null id, vector or component are dropped. Shorter vectors are zero-padded, and scores
    are clamped to the int64 range. Queries are deduplicated, while a duplicate candidate takes one
    rank per copy. If either input is empty, the result is empty.
    """
    query_df, n_query_blocks = _assign_blocks(queries, block_queries)
    candidate_df, n_candidate_blocks = _assign_blocks(candidates, block_candidates)

    def explode_block_ids(n_blocks: int) -> Column:
        return explode(sequence(lit(0).cast("long"), lit(n_blocks - 1)))

    tile_keys = ["query_block", "candidate_block"]
    query_tiles = query_df.withColumnRenamed("block", tile_keys[0]).withColumn(
        tile_keys[1], explode_block_ids(n_candidate_blocks)
    )
    # At most k copies of a row can appear in the top k.
    copies = explode(sequence(lit(1), least("copies", lit(k))))
    candidate_tiles = (
        candidate_df.withColumn("copies", copies)
        .withColumnRenamed("block", tile_keys[1])
        .withColumn(tile_keys[0], explode_block_ids(n_query_blocks))
    )
    tile_top_k = (
        query_tiles.groupBy(tile_keys)
        .cogroup(candidate_tiles.groupBy(tile_keys))
        .applyInArrow(
            partial(_search_blocks, k),
            "query_id long, row_hash long, vec_id long, score long",
        )
    )
    rank_window = Window.partitionBy("query_id", "row_hash").orderBy(
        desc("score"), "vec_id"
    )
    ranked = tile_top_k.withColumn("rank", row_number().over(rank_window))
    return ranked.where(col("rank") <= k).select("query_id", "rank", "vec_id", "score")
