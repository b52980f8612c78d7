"""Group near-duplicate documents by the similarity of their word shingle sets.

1. Deduplicate identical sets by fingerprint, regardless of the number of copies.
2. Cluster the remaining documents into candidate groups with an LSH forest over MinHash signatures.
3. Verify edges within each candidate group on the full sets, so no edge relies on an estimate.
4. Compute the connected components of those edges to get the final groups.
"""

from fractions import Fraction
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, coalesce, col, count, first, struct

from flagfall.llm.arrays import (
    Batches,
    RaggedArray,
    iter_chunks,
    mix64,
    hash_ngrams,
    split_on_whitespace,
    text_bytes,
    iter_text_chunks,
)
from flagfall.llm.components import connected_components
from flagfall.llm.frames import settled, materialize_with_cleanup, unpack_doc
from flagfall.llm.lsh_forest import find_candidate_edges, compute_minhash_signatures
from flagfall.llm.set_links import find_verified_edges

_FINGERPRINT_COLUMNS = ["fingerprint", "fingerprint_check"]
_SIGNATURE_SCHEMA = (
    "doc_id long, n_shingles long, fingerprint long, fingerprint_check long, "
    "signature binary, sketch binary"
)


def _build_shingle_sets(texts: pa.Array, shingle_words: int) -> RaggedArray:
    word_hashes = split_on_whitespace(text_bytes(pc.ascii_lower(texts))).hashes()
    return hash_ngrams(word_hashes, shingle_words, keep_short=True).distinct()


def _compute_signatures(shingle_words: int, batches: Batches) -> Batches:
    for chunk in iter_chunks(batches, "text"):
        sets = _build_shingle_sets(chunk["text"], shingle_words)
        fingerprints = [
            sets.sums(hashes).view(np.int64)
            for hashes in (sets.values, mix64(sets.values))
        ]
        metadata = {"doc_id": chunk["doc_id"], "n_shingles": sets.lengths}
        yield pa.record_batch(
            metadata
            | dict(zip(_FINGERPRINT_COLUMNS, fingerprints))
            | compute_minhash_signatures(sets)
        )


def _find_duplicate_components(
    texts: DataFrame,
    signed: DataFrame,
    shingle_words: int,
    similarity: float,
    block_shingles: int,
) -> DataFrame:
    """Return the ``component`` of each ``doc_id`` with a duplicate shingle set or a verified edge."""
    valid_signatures = signed.where("n_shingles > 0 AND doc_id IS NOT NULL")
    distinct_sets = settled(
        valid_signatures.groupBy(*_FINGERPRINT_COLUMNS, "signature", "sketch").agg(
            F.min("doc_id").alias("doc_id"), count("*").alias("copies")
        ),
        "distinct-sets",
    )
    canonical_ids = distinct_sets.where("copies > 1").select(
        *_FINGERPRINT_COLUMNS, col("doc_id").alias("other")
    )
    duplicate_edges = valid_signatures.join(canonical_ids, _FINGERPRINT_COLUMNS).select(
        "doc_id", "other"
    )

    @arrow_udf("array<long>")
    def compute_shingles(column: pa.Array) -> pa.Array:
        sets = [
            _build_shingle_sets(chunk, shingle_words)
            for chunk in iter_text_chunks(column)
        ]
        return RaggedArray.concatenate(sets).to_arrow(np.int64)

    candidate_groups = connected_components(
        find_candidate_edges(distinct_sets, similarity)
    )
    candidates = (
        texts.join(candidate_groups.hint("shuffle_hash"), "doc_id")
        .distinct()
        .select(
            col("component").alias("family"),
            "doc_id",
            compute_shingles("text").alias("shingles"),
        )
    )
    threshold = Fraction(similarity).limit_denominator(10_000)
    return connected_components(
        duplicate_edges.union(
            find_verified_edges(candidates, threshold, block_shingles)
        )
    )


def find_near_duplicate_groups(
    docs: DataFrame,
    shingle_words: int = 5,
    similarity: float = 0.8,
    block_shingles: int = 2**18,
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles``, ``component_id`` and ``kept`` for each row of ``docs``.

    Each text is ASCII-lowercased and converted to a set of shingles of ``shingle_words`` words; a
    shorter text forms a single shingle. Documents share an edge if the Jaccard similarity of their
    sets is at least ``similarity``. ``component_id`` is the smallest id in the connected component,
    and that document is marked ``kept``. Every edge is verified exactly. The false negative rate is
    about 1 in 10,000 for pairs at the threshold, and far lower for more similar pairs.

    Texts are not truncated. Null texts and texts with no words have empty sets and no edges. Rows
    with the same id are treated as one document with the edges of all its texts. Rows with a null
    id have no edges or component, and are kept. Other columns are ignored.
    """
    texts = docs.select(col("doc_id").cast("long"), "text")
    signatures = settled(
        texts.mapInArrow(
            partial(_compute_signatures, shingle_words), _SIGNATURE_SCHEMA
        ),
        "signatures",
    )
    find_components = partial(
        _find_duplicate_components,
        texts,
        signatures,
        shingle_words,
        similarity,
        block_shingles,
    )
    groups = materialize_with_cleanup(docs.sparkSession, find_components, "components")
    component = coalesce("component", "doc_id")
    return signatures.join(groups, "doc_id", "left").select(
        "doc_id",
        "n_shingles",
        component.alias("component_id"),
        component.eqNullSafe(col("doc_id")).alias("kept"),
    )


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 5, similarity: float = 0.8
) -> DataFrame:
    """Keep one document per :func:`find_near_duplicate_groups` group, with its columns unchanged.

    Rows with the same id and text are deduplicated. All rows with a null id are kept.
    """
    groups = find_near_duplicate_groups(docs, shingle_words, similarity).dropna(
        subset="doc_id"
    )
    duplicate_ids = (
        groups.groupBy("doc_id", "kept")
        .count()
        .where("NOT kept OR count > 1")
        .drop("count")
    )
    packed_docs = docs.select("doc_id", struct("*").alias("doc"))
    duplicate_ids = settled(duplicate_ids, "duplicates")
    unique_docs = packed_docs.join(duplicate_ids.hint("shuffle_hash"), "doc_id", "anti")
    repeated_ids = duplicate_ids.where("kept")
    if repeated_ids.isEmpty():
        return unpack_doc(unique_docs)
    deduplicated = (
        packed_docs.join(repeated_ids, "doc_id", "semi")
        .groupBy("doc_id", "doc.text")
        .agg(first("doc"))
    )
    return unpack_doc(unique_docs.union(deduplicated.drop("text")))
