"""Verify candidate groups against their full shingle sets and emit edges between similar members.

Each member has a ``family`` (its candidate group), a ``doc_id`` and ``shingles``. Any two members
of a group whose Jaccard similarity reaches the threshold end up connected, but only a spanning set
of edges is produced, and members that are already connected are not compared. Groups of any size
are processed in blocks of bounded size.
"""

from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_union,
    ceil,
    coalesce,
    col,
    count,
    explode,
    greatest,
    least,
    lit,
    pmod,
    sequence,
    size,
    struct,
    transform,
    when,
    xxhash64,
)

from flagfall.llm.arrays import RaggedArray
from flagfall.llm.components import EDGE_SCHEMA, connected_components, build_star_edges
from flagfall.llm.frames import settled

# Per-member overhead, in shingles, when sizing blocks. This also bounds the members per block.
_MEMBER_OVERHEAD = 2048

# About this many members of a large group are replicated to every block to connect the blocks.
_NUM_REPRESENTATIVES = 4


def _merge_component_labels(
    labels: np.ndarray, sets: RaggedArray, threshold: Fraction
) -> np.ndarray:
    """Return ``labels`` with the components of similar sets merged under their smallest label."""
    labels, sizes = labels.copy(), sets.lengths
    vocabulary, codes = np.unique(sets.values, return_inverse=True)
    encoded = RaggedArray.of_lengths(codes, sizes)
    in_current = np.zeros(len(vocabulary), bool)
    for row in range(len(sets) - 1):
        candidates = row + np.flatnonzero(labels[row:] != labels[row])
        if not len(candidates):
            continue
        candidate_sets = encoded.take(candidates)
        in_current[encoded[row]] = True
        overlap = candidate_sets.sums(in_current[candidate_sets.values])
        in_current[encoded[row]] = False
        union = sizes[row] + sizes[candidates] - overlap
        similar = candidates[
            overlap * threshold.denominator >= union * threshold.numerator
        ]
        labels_to_merge = labels[[row, *similar]]
        labels[np.isin(labels, labels_to_merge)] = labels_to_merge.min()
    return labels


def _find_intra_block_edges(members: DataFrame, threshold: Fraction) -> DataFrame:
    """Return edges between the ``component`` labels of similar members in the same ``block``."""

    def find_edges(block: pa.Table) -> pa.Table:
        labels = block["component"].to_numpy()
        merged = _merge_component_labels(
            labels, RaggedArray.from_arrow(block["shingles"]), threshold
        )
        return pa.table(build_star_edges(labels, merged))

    blocks = members.select("family", "block", "component", "shingles").groupBy(
        "family", "block"
    )
    return blocks.applyInArrow(find_edges, EDGE_SCHEMA)


def _with_group_aggregates(
    members: DataFrame, *aggs: Column, of: DataFrame | None = None
) -> DataFrame:
    """Join per-``family`` aggregates onto ``members``, computing them from ``of`` if given."""
    group_stats = (members if of is None else of).groupBy("family").agg(*aggs)
    return members.join(settled(group_stats, "families"), "family")


def _required_block_count(
    n_shingles: Column, n_members: Column, block_shingles: int
) -> Column:
    return least(
        ceil((n_shingles + _MEMBER_OVERHEAD * n_members) / block_shingles), n_members
    )


def _member_block_id(count_col: str) -> Column:
    return pmod("member", count_col)


def _all_block_ids(count_col: str) -> Column:
    return sequence(lit(0), col(count_col) - 1)


def _prune_unmatchable_members(members: DataFrame, threshold: Fraction) -> DataFrame:
    """Drop members with too many unique shingles to reach ``threshold`` even in the best case.

    Adds ``private``, the number of shingles that no other member of the group has. This rules out
    pages that only share a template without any pairwise comparison.
    """
    unique_counts = (
        members.select("family", "member", explode("shingles").alias("shingle"))
        .groupBy("family", "shingle")
        .agg(count("*").alias("holders"), F.min("member").alias("member"))
        .where("holders = 1")
        .groupBy("family", "member")
        .agg(count("*").alias("private"))
    )
    max_overlap = col("size") - col("private")
    min_union = col("private") + greatest("smallest", max_overlap)
    return (
        members.join(unique_counts, ["family", "member"], "left")
        .fillna(0, "private")
        .where(max_overlap * threshold.denominator >= min_union * threshold.numerator)
    )


def _find_minor_component_edges(
    members: DataFrame, threshold: Fraction, block_shingles: int
) -> DataFrame:
    """Compare members outside a group's largest ``component`` against the whole group."""
    sizes = members.groupBy("family", "component").agg(
        count("*").alias("count"), F.sum("size").alias("volume")
    )
    largest = F.max(struct("count", "volume", "component"))
    minor_totals = [F.sum(metric) - largest[metric] for metric in ("volume", "count")]
    n_minor_blocks = _required_block_count(*minor_totals, block_shingles).alias(
        "groups"
    )
    members = _with_group_aggregates(
        members, largest["component"].alias("largest"), n_minor_blocks, of=sizes
    )
    members = members.where("groups > 0")
    is_minor = col("component") != col("largest")

    # Pair each block of minor-component members with each block of the whole group.
    def tile_id(minor_block: Column, block: Column) -> Column:
        return minor_block * col("blocks") + block

    base_tiles = transform(
        _all_block_ids("groups"), lambda i: tile_id(i, _member_block_id("blocks"))
    )
    minor_tiles = transform(
        _all_block_ids("blocks"), lambda i: tile_id(_member_block_id("groups"), i)
    )
    tiles = when(is_minor, array_union(base_tiles, minor_tiles)).otherwise(base_tiles)
    return _find_intra_block_edges(
        members.withColumn("block", explode(tiles)), threshold
    )


def _find_cross_block_edges(
    members: DataFrame, threshold: Fraction, block_shingles: int
) -> DataFrame:
    """Find edges within groups that span multiple blocks.

    A few representatives, including the member with the fewest unique shingles, are replicated to
    every block. In a group of duplicates, this connects nearly all members at linear cost. The
    remaining members are then compared exhaustively.
    """
    members = settled(
        _prune_unmatchable_members(members, threshold), "linkable-members"
    )
    typical_id = F.min(struct("private", "doc_id"))["doc_id"].alias("typical")
    with_stats = _with_group_aggregates(members, typical_id, count("*").alias("count"))
    is_representative = (col("doc_id") == col("typical")) | (
        _member_block_id("count") < _NUM_REPRESENTATIVES
    )
    blocks = when(is_representative, _all_block_ids("blocks")).otherwise(
        array(_member_block_id("blocks"))
    )
    assigned = with_stats.withColumn("component", col("doc_id")).withColumn(
        "block", explode(blocks)
    )
    components = connected_components(_find_intra_block_edges(assigned, threshold))
    labelled = members.join(components, "doc_id", "left").withColumn(
        "component", coalesce("component", "doc_id")
    )
    minor_edges = _find_minor_component_edges(
        settled(labelled, "connected-members"), threshold, block_shingles
    )
    return minor_edges.union(components)


def find_verified_edges(
    members: DataFrame, threshold: Fraction, block_shingles: int
) -> DataFrame:
    """Return edges between ``doc_id`` and ``other`` that connect exactly the similar members.

    A task holds about ``block_shingles`` shingles at a time, or a few sets if those are larger.
    """
    metadata = {
        "size": size("shingles").cast("long"),
        "member": xxhash64("doc_id", "shingles"),
    }
    members = _with_group_aggregates(
        settled(members.withColumns(metadata), "members"),
        _required_block_count(F.sum("size"), count("*"), block_shingles).alias(
            "blocks"
        ),
        F.min("size").alias("smallest"),
    )
    single_block = members.where("blocks = 1")
    multi_block = members.where("blocks > 1")
    edges = _find_intra_block_edges(
        single_block.withColumns({"block": lit(0), "component": col("doc_id")}),
        threshold,
    )
    if multi_block.isEmpty():
        return edges
    return edges.union(_find_cross_block_edges(multi_block, threshold, block_shingles))
