"""Detect benchmark contamination in training documents.

Each text is split into overlapping passages, and each passage queries a BM25 index of the benchmark
items. Every retrieved item is then compared with the full document to measure question and answer
overlap. Leak detection does not shuffle document text.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial, reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_set,
    concat_ws,
    count,
    explode,
    isnull,
    length,
    octet_length,
    pmod,
    regexp_extract,
    size,
    sort_array,
    struct,
    substr,
    when,
    xxhash64,
)
from pyspark.sql.pandas.types import from_arrow_schema

from flagfall.llm.arrays import (
    Batches,
    RaggedArray,
    iter_chunks,
    hash_ngrams,
    plain_words,
)
from flagfall.llm.bm25 import TERM_WORDS, Bm25Index, CollectionStats
from flagfall.llm.frames import (
    DOCUMENT_KEY,
    document_key,
    settled,
    unpack_doc,
    join_results,
)

# An item's word counts as shared if it is in an n-gram of this length also found in the document.
PHRASE_WORDS = 5

# Number of words between the starts of consecutive passages.
PASSAGE_STRIDE = 24

_LEAK_FIELDS = {
    "item_id": pa.int64(),
    "bm25": pa.float64(),
    "question_overlap": pa.float64(),
    "answer_overlap": pa.float64(),
}
_LEAK_SCHEMA = pa.schema(dict.fromkeys(DOCUMENT_KEY, pa.int64()) | _LEAK_FIELDS)
_ITEM_STATS_SCHEMA = "shard long, length long, needed long, terms array<long>"


@dataclass(frozen=True)
class LeakRule:
    """A document leaks an item if they share at least ``min_words`` words, covering at least
    ``min_overlap`` of the question or of the answer. For shorter questions, the minimum is the
    question length instead. It is never less than ``PHRASE_WORDS``."""

    min_words: int = 8
    min_overlap: float = 0.2


def _prepare_items(
    items: pa.Table, rule: LeakRule
) -> tuple[pa.Table, RaggedArray, np.ndarray, np.ndarray]:
    """Return usable items with their word hashes, question lengths and minimum shared word counts.

    Items under ``PHRASE_WORDS`` words are dropped, as their matches could be coincidental.
    """
    words = plain_words(items["text"].combine_chunks()).hashes()
    usable_rows = np.flatnonzero(words.lengths >= PHRASE_WORDS)
    question_lengths = plain_words(items["question"].combine_chunks()).starts.lengths[
        usable_rows
    ]
    required_words = np.maximum(
        np.minimum(question_lengths, rule.min_words), PHRASE_WORDS
    )
    return (
        items.take(usable_rows),
        words.take(usable_rows),
        question_lengths,
        required_words,
    )


class _BenchmarkIndex:
    """An index of one benchmark shard. ``stats`` and ``max_required_words`` cover all shards."""

    def __init__(
        self,
        items: pa.Table,
        rule: LeakRule,
        stats: CollectionStats,
        max_required_words: int,
    ):
        items, self._words, self._question_words, self._needed = _prepare_items(
            items, rule
        )
        self.ids = items["item_id"].to_pylist()
        self._rule = rule
        self._most_needed = max_required_words
        self._index = Bm25Index(self._words, self._needed, stats)

    def leaks(self, texts: pa.Array) -> Iterator[tuple[int, tuple]]:
        """Yield the text's row index and the ``_LEAK_FIELDS`` values for each leak."""
        words = plain_words(texts).hashes()
        for row, scores in self._retrieve(words).items():
            doc_ngrams = hash_ngrams(words.take(np.array([row])), PHRASE_WORDS).values
            for item, score in scores.items():
                shared_mask = self._shared_words(item, doc_ngrams)
                field_masks = np.split(shared_mask, [self._question_words[item]])
                overlaps = [
                    float(mask.sum() / max(len(mask), 1)) for mask in field_masks
                ]
                if (
                    shared_mask.sum() >= self._needed[item]
                    and max(overlaps) >= self._rule.min_overlap
                ):
                    yield row, (self.ids[item], score, *overlaps)

    def _retrieve(self, words: RaggedArray) -> dict[int, dict[int, float]]:
        """Map each row to the candidate items its passages retrieve, with their best scores."""
        terms = hash_ngrams(words, TERM_WORDS)
        term_ids = self._index.terms.find(terms.values)
        hit_positions = np.flatnonzero(term_ids >= 0)
        passage_indices = RaggedArray.of_ranges(0, -(-terms.lengths // PASSAGE_STRIDE))
        rows = passage_indices.owners
        starts = terms.offsets[rows] + passage_indices.values * PASSAGE_STRIDE
        # Overlap passages so that every run of the required length fits entirely within one.
        width = PASSAGE_STRIDE + self._most_needed - TERM_WORDS
        stops = np.minimum(starts + width, terms.offsets[rows + 1])
        hit_starts, hit_stops = np.searchsorted(hit_positions, [starts, stops])
        hit_indices = RaggedArray.of_ranges(hit_starts, hit_stops - hit_starts)
        passages = RaggedArray(
            term_ids[hit_positions[hit_indices.values]], hit_indices.offsets
        )

        scores_by_row = {}
        for passage in self._index.promising(passages):
            for item, score in self._index.search(passages[passage]):
                scores = scores_by_row.setdefault(int(rows[passage]), {})
                scores[item] = max(score, scores.get(item, 0.0))
        return scores_by_row

    def _shared_words(self, item: int, doc_ngrams: np.ndarray) -> np.ndarray:
        item_ngrams = hash_ngrams(
            self._words.take(np.array([item])), PHRASE_WORDS
        ).values
        return np.convolve(np.isin(item_ngrams, doc_ngrams), np.ones(PHRASE_WORDS)) > 0


def _scan_for_leaks(benchmark: _BenchmarkIndex, batches: Batches) -> Batches:
    for chunk in iter_chunks(batches, "text"):
        keys = chunk.select(DOCUMENT_KEY).to_pylist()
        leaks = benchmark.leaks(chunk["text"])
        rows = [keys[row] | dict(zip(_LEAK_FIELDS, leak)) for row, leak in leaks]
        yield pa.RecordBatch.from_pylist(rows, _LEAK_SCHEMA)


def _compute_item_stats(rule: LeakRule, batches: Batches) -> Batches:
    for chunk in iter_chunks(batches, "text"):
        items, words, _, required_words = _prepare_items(pa.table(chunk), rule)
        terms = hash_ngrams(words, TERM_WORDS)
        stats = {
            "shard": items["shard"].to_numpy(),
            "length": terms.lengths,
            "needed": required_words,
        }
        yield pa.record_batch(stats | {"terms": terms.distinct().to_arrow(np.int64)})


def _build_index_shards(
    items: DataFrame, rule: LeakRule, max_index_bytes: int
) -> Iterator[_BenchmarkIndex]:
    """Yield shards indexing about ``max_index_bytes`` of text each, scored with global statistics."""
    text = concat_ws("\n", "question", "answer").alias("text")
    items = items.select(col("item_id").cast("long"), "question", text).distinct()
    num_shards = math.ceil(
        (items.agg(F.sum(octet_length("text"))).first()[0] or 0) / max_index_bytes
    )
    if not num_shards:
        return
    items = items.withColumn("shard", pmod(xxhash64("item_id", "text"), num_shards))
    item_stats = settled(
        items.mapInArrow(partial(_compute_item_stats, rule), _ITEM_STATS_SCHEMA),
        "item-terms",
    )
    num_items, total_length, max_required_words, nonempty_shards = item_stats.agg(
        count("*"), F.sum("length"), F.max("needed"), collect_set("shard")
    ).first()
    terms = item_stats.select("shard", explode("terms").alias("term"))
    doc_freqs = settled(terms.groupBy("term").count(), "term-spreads")
    for shard in sorted(nonempty_shards):
        in_shard = col("shard") == shard
        shard_freqs = doc_freqs.join(terms.where(in_shard), "term", "semi").toArrow()
        order = shard_freqs["term"].to_numpy().view(np.uint64).argsort()
        stats = CollectionStats(
            num_items, total_length / num_items, shard_freqs["count"].to_numpy()[order]
        )
        yield _BenchmarkIndex(
            items.where(in_shard).toArrow().sort_by("item_id"),
            rule,
            stats,
            max_required_words,
        )


def _match_benchmark_items(
    docs: DataFrame, items: DataFrame, rule: LeakRule, max_index_bytes: int
) -> DataFrame:
    """Return one ``_LEAK_SCHEMA`` row per row of ``docs`` and item that it leaks."""
    spark = docs.sparkSession
    schema = from_arrow_schema(_LEAK_SCHEMA)
    texts = docs.select(*document_key(docs), "text")
    shard_leaks = []
    for benchmark in _build_index_shards(items, rule, max_index_bytes):
        shard_leaks.append(
            settled(
                texts.mapInArrow(partial(_scan_for_leaks, benchmark), schema), "leaks"
            )
        )
    return reduce(
        DataFrame.union,
        shard_leaks,
        spark.createDataFrame(_LEAK_SCHEMA.empty_table(), schema),
    )


def split_question_answer(items: DataFrame) -> DataFrame:
    """Split ``text`` into ``question`` and ``answer`` (the last sentence, if there are several)."""
    question = regexp_extract("text", r"(?s)\A.*[.?!:]\s(?=\s*+\S)", 0)
    question = when(question == "", col("text")).otherwise(question)
    answer = substr("text", length(question) + 1)
    return items.select("item_id", question.alias("question"), answer.alias("answer"))


def find_leaks(
    docs: DataFrame,
    items: DataFrame,
    rule: LeakRule = LeakRule(),
    max_index_bytes: int = 2**24,
) -> DataFrame:
    """Add a ``contaminated`` flag and a ``leaks`` array of matched benchmark items to ``docs``.

    ``items`` must have an integer ``item_id``, a ``question`` and an ``answer``. Each leak contains
    the ``item_id``, the best passage's ``bm25`` score, and ``question_overlap`` and
    ``answer_overlap`` ratios from 0 to 1. Matching ignores case, punctuation and whitespace.

    Each index holds about ``max_index_bytes`` of item text. Larger benchmarks are sharded, with one
    pass over the documents per shard. Sharding does not affect scores or leaks.

    Texts are searched in full. Null texts, questions and answers are treated as empty, and an empty
    benchmark flags nothing. Items are deduplicated. All input rows are preserved, including
    duplicates and rows without an id. Existing ``contaminated`` and ``leaks`` columns are replaced.
    """
    sorted_leaks = sort_array(collect_set(struct(*_LEAK_FIELDS))).alias("leaks")
    leaks_by_doc = (
        _match_benchmark_items(docs, items, rule, max_index_bytes)
        .groupBy(DOCUMENT_KEY)
        .agg(sorted_leaks)
    )
    leaks = coalesce(
        "leaks", array().cast(leaks_by_doc.schema["leaks"].dataType.simpleString())
    )
    return unpack_doc(
        join_results(docs, leaks_by_doc), contaminated=size(leaks) > 0, leaks=leaks
    )


def drop_contaminated(
    docs: DataFrame,
    items: DataFrame,
    rule: LeakRule = LeakRule(),
    max_index_bytes: int = 2**24,
) -> DataFrame:
    """Drop the rows that :func:`find_leaks` would flag, leaving the columns unchanged.

    The contaminated keys are materialised first so that Spark knows their size. The texts are only
    shuffled if those keys are too large to broadcast.
    """
    contaminated_keys = (
        _match_benchmark_items(docs, items, rule, max_index_bytes)
        .groupBy(DOCUMENT_KEY)
        .count()
    )
    joined = join_results(docs, settled(contaminated_keys, "leaking-documents"))
    return unpack_doc(joined.where(isnull("count")))
