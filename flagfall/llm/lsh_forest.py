"""MinHash signatures and LSH forest candidate generation (Bawa, Condie and Ganesan, 2005).

Each tree labels a document with a few of its MinHash values and is stored as the sorted labels, so
documents with a long common prefix are neighbours. A bucket is a run of rows with the same prefix.
Prefix depth is adaptive: where many rows share a prefix, a longer one is required. This bounds the
comparisons per row, and range partitioning spreads oversized buckets across partitions.

Sketches can only reject pairs that are compared. Most pairs in an oversized bucket are not, so all
its rows remain candidates of each other and must be verified on their full sets.
"""

import math
from functools import partial

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame
from pyspark.sql.functions import array, concat, explode, lit, substring
from pyspark.sql.pandas.types import from_arrow_schema

from flagfall.llm.arrays import Batches, RaggedArray, mix64, align_to_schema
from flagfall.llm.components import EDGE_SCHEMA, build_star_edges
from flagfall.llm.frames import settled

TREES, DEPTH = 16, 8
NUM_HASHES = TREES * DEPTH

# Buckets with more rows than this are split on a longer prefix.
MAX_LEAF_ROWS = 16

# Maximum probability that two documents at the similarity threshold share no bucket in any tree.
_MAX_FALSE_NEGATIVE_RATE = 1e-4

# Outside oversized buckets, candidates are kept if their sketch agreement is no more than this many
# standard deviations below the expected agreement at the similarity threshold.
_NUM_STD_DEVS = 4.5

_HASH_MULTIPLIERS = (mix64(np.arange(1, NUM_HASHES + 1, dtype=np.uint64)) | 1).astype(
    np.uint32
)

# Including the ID lets range partitioning split a run of equal labels.
_SORT_COLUMNS = ["label", "doc_id"]

# Output of a partition scan: candidate edges, plus the boundary rows at both ends of the partition.
_SCAN_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "other": pa.int64(),
        "label": pa.binary(),
        "sketch": pa.binary(),
    }
)


def _matrix_to_binary(matrix: np.ndarray) -> pa.Array:
    return pa.array([row.tobytes() for row in matrix], pa.binary())


def _binary_to_matrix(values: pa.Array, dtype: type) -> np.ndarray:
    fixed = values.cast(pa.binary(len(values[0].as_py())))
    buffer = np.frombuffer(fixed.buffers()[1], np.uint8)[
        fixed.offset * fixed.type.byte_width :
    ]
    return (
        buffer[: len(fixed) * fixed.type.byte_width].view(dtype).reshape(len(fixed), -1)
    )


def compute_minhash_signatures(sets: RaggedArray) -> dict[str, pa.Array]:
    """Compute each set's MinHash ``signature`` (16 bits per hash) and ``sketch`` (4 bits)."""
    members = sets.values.astype(np.uint32)
    minhashes = np.column_stack(
        [
            sets.reduce(np.minimum, members * multiplier)
            for multiplier in _HASH_MULTIPLIERS
        ]
    )
    digests = mix64(minhashes.astype(np.uint64))
    nibbles = (digests >> 60).astype(np.uint8)
    return {
        "signature": _matrix_to_binary(digests.astype(np.uint16)),
        "sketch": _matrix_to_binary(nibbles[:, ::2] << 4 | nibbles[:, 1::2]),
    }


def _min_prefix_depth(similarity: float) -> int:
    depths = range(1, DEPTH + 1)
    return max(
        [
            1,
            *[
                depth
                for depth in depths
                if (1 - similarity**depth) ** TREES <= _MAX_FALSE_NEGATIVE_RATE
            ],
        ]
    )


def _min_matching_hashes(similarity: float) -> float:
    match_prob = similarity + (1 - similarity) / 16
    return NUM_HASHES * match_prob - _NUM_STD_DEVS * math.sqrt(
        NUM_HASHES * match_prob * (1 - match_prob)
    )


def find_neighbour_pairs(
    labels: np.ndarray, least_depth: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the row indices of candidate pairs among the sorted ``labels``.

    These are all pairs within a leaf (the shallowest bucket of at most ``MAX_LEAF_ROWS`` rows),
    plus adjacent rows sharing a prefix of ``least_depth`` values, which connect the leaves of an
    oversized bucket.
    """
    adjacent_prefix_lengths = (labels[1:] == labels[:-1]).cumprod(axis=1).sum(axis=1)
    padded = np.pad(adjacent_prefix_lengths, MAX_LEAF_ROWS)
    # Entry (i, s) is the common prefix length of row i - MAX_LEAF_ROWS and the row s + 1 after it.
    prefix_lengths = np.minimum.accumulate(
        sliding_window_view(padded, MAX_LEAF_ROWS), axis=1
    )
    oversized_depth = sliding_window_view(prefix_lengths[:, -1], MAX_LEAF_ROWS + 1).max(
        axis=1
    )
    required_depth = np.tile(
        np.maximum(oversized_depth + 1, least_depth)[:, None], MAX_LEAF_ROWS
    )
    required_depth[:, 0] = least_depth
    rows, offsets = np.nonzero(prefix_lengths[MAX_LEAF_ROWS:] >= required_depth)
    return rows, rows + offsets + 1


def _exceeds_leaf_size(labels: np.ndarray, depth: int) -> np.ndarray:
    """Return a mask of sorted ``labels`` whose bucket at ``depth`` exceeds ``MAX_LEAF_ROWS``."""
    is_bucket_start = (labels[1:, :depth] != labels[:-1, :depth]).any(axis=1)
    bucket_ids = np.pad(is_bucket_start, (1, 0)).cumsum()
    return np.bincount(bucket_ids)[bucket_ids] > MAX_LEAF_ROWS


def _build_candidate_edges(batch: pa.RecordBatch, similarity: float) -> pa.RecordBatch:
    # The first value of each label is the tree index.
    labels = _binary_to_matrix(batch["label"], np.uint16)
    depth = _min_prefix_depth(similarity) + 1
    left, right = find_neighbour_pairs(labels, depth)
    sketches = _binary_to_matrix(batch["sketch"], np.uint8)
    ids = batch["doc_id"].to_numpy()
    differences = sketches[left] ^ sketches[right]
    num_matches = (differences < 16).sum(axis=1) + (differences & 15 == 0).sum(axis=1)
    is_candidate = (
        num_matches >= _min_matching_hashes(similarity)
    ) | _exceeds_leaf_size(labels, depth)[left]
    return build_star_edges(ids[left[is_candidate]], ids[right[is_candidate]])


def _with_overlap(batches: Batches) -> Batches:
    """Yield each non-empty batch with up to ``MAX_LEAF_ROWS`` preceding rows prepended."""
    overlap = []
    for batch in filter(len, batches):
        combined = pa.concat_batches([*overlap, batch])
        yield combined
        overlap = [combined[-MAX_LEAF_ROWS:]]


def _find_cross_partition_edges(
    boundary_rows: DataFrame, similarity: float
) -> DataFrame:
    """Find candidate edges across range partitions, using the few ``boundary_rows`` of each."""

    def scan_tree(tree: pa.Table) -> pa.Table:
        distinct = tree.group_by(
            [*_SORT_COLUMNS, "sketch"], use_threads=False
        ).aggregate([])
        batches = distinct.sort_by(
            [(name, "ascending") for name in _SORT_COLUMNS]
        ).to_batches(10_000)
        return pa.Table.from_batches(
            [
                _build_candidate_edges(batch, similarity)
                for batch in _with_overlap(batches)
            ]
        )

    trees = boundary_rows.withColumn("tree", substring("label", 1, 1)).groupBy("tree")
    return trees.applyInArrow(scan_tree, EDGE_SCHEMA)


def _scan_partition(similarity: float, batches: Batches) -> Batches:
    batch = None
    for batch_idx, batch in enumerate(_with_overlap(batches)):
        yield align_to_schema(_build_candidate_edges(batch, similarity), _SCAN_SCHEMA)
        if batch_idx == 0:
            yield align_to_schema(batch[:MAX_LEAF_ROWS], _SCAN_SCHEMA)
    if batch is not None:
        yield align_to_schema(batch[-MAX_LEAF_ROWS:], _SCAN_SCHEMA)


def find_candidate_edges(signatures: DataFrame, similarity: float) -> DataFrame:
    """Return edges connecting all documents that may meet the ``similarity`` threshold.

    There is at most one edge per document and tree. ``signatures`` must have ``doc_id`` and the
    columns returned by :func:`compute_minhash_signatures`.
    """
    width = 2 * DEPTH
    labels = [
        concat(lit(bytes([tree, 0])), substring("signature", tree * width + 1, width))
        for tree in range(TREES)
    ]
    scanned = settled(
        signatures.select("doc_id", explode(array(*labels)).alias("label"), "sketch")
        .repartitionByRange(*_SORT_COLUMNS)
        .sortWithinPartitions(*_SORT_COLUMNS)
        .mapInArrow(
            partial(_scan_partition, similarity), from_arrow_schema(_SCAN_SCHEMA)
        ),
        "forest",
    )
    cross_partition_edges = _find_cross_partition_edges(
        scanned.dropna(subset="label"), similarity
    )
    return scanned.select("doc_id", "other").dropna().union(cross_partition_edges)
