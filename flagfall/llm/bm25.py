"""A BM25 inverted index that retrieves every item whose score meets its per-item threshold.

Terms are word bigrams. Each posting stores its BM25 weight divided by its item's threshold, so a
query retrieves the items whose matching postings sum to at least 1. Retrieval uses block-max WAND
(Ding and Suel, 2011) over blocks of consecutive items.
"""

from bisect import bisect_left
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import accumulate

import numpy as np

from flagfall.llm.arrays import HashIndex, RaggedArray, hash_ngrams

TERM_WORDS = 2
BLOCK_ITEMS = 16

# Standard BM25 parameters for term frequency saturation and length normalisation.
_K1, _B = 1.2, 0.75

# Slightly below 1 to allow for floating-point rounding error.
_THRESHOLD_TOLERANCE_FACTOR = 1 - 1e-6

# When prefiltering, a term that occurs in more blocks than this is assumed to occur in all of them.
_SCREENED_BLOCKS = 32


def _group_by_row(
    values: np.ndarray, row_indices: np.ndarray, num_rows: int
) -> RaggedArray:
    return RaggedArray.of_lengths(values, np.bincount(row_indices, minlength=num_rows))


@dataclass(frozen=True)
class CollectionStats:
    """Collection-wide statistics for an index shard: the item count, the mean item length in terms,
    and the document frequency of each of the shard's terms, in ascending order of term hash.
    """

    size: int
    mean_length: float
    spread: np.ndarray


class Bm25Index:
    """A BM25 index over ``items``, given as rows of word hashes.

    An item's threshold is the score of its lowest-scoring window of ``window_words[item]`` words,
    so any query containing that many consecutive words of the item is guaranteed to retrieve it.
    For a shard of a larger collection, pass ``stats`` to get collection-wide scores and thresholds.
    """

    def __init__(
        self,
        items: RaggedArray,
        window_words: np.ndarray,
        stats: CollectionStats | None = None,
    ):
        bigrams = hash_ngrams(items, TERM_WORDS)
        self.terms = HashIndex(bigrams.values)
        num_items = len(items)
        keys = self.terms.find(bigrams.values) * num_items + bigrams.owners
        keys, posting_indices, term_freqs = np.unique(
            keys, return_inverse=True, return_counts=True
        )
        term_ids, item_ids = np.divmod(keys, num_items)
        self._postings = _group_by_row(item_ids, term_ids, len(self.terms))

        stats = stats or CollectionStats(
            num_items, bigrams.lengths.mean(), self._postings.lengths
        )
        doc_freqs = stats.spread[term_ids]
        idf = np.log1p((stats.size - doc_freqs + 0.5) / (doc_freqs + 0.5))
        length_ratios = bigrams.lengths[item_ids] / stats.mean_length
        weights = (
            idf
            * term_freqs
            * (_K1 + 1)
            / (term_freqs + _K1 * (1 - _B + _B * length_ratios))
        )

        occurrence_weights = RaggedArray(
            (weights / term_freqs)[posting_indices], bigrams.offsets
        )
        kernels = map(np.ones, window_words - TERM_WORDS + 1)
        self.thresholds = np.array(
            [
                np.convolve(occurrence_weights[item], kernel, "valid").min()
                for item, kernel in enumerate(kernels)
            ]
        )
        self._impacts = weights / self.thresholds[item_ids]
        self._term_maxima = self._postings.reduce(np.maximum, self._impacts)

        self._block_count = num_items // BLOCK_ITEMS + 1
        block_keys = term_ids * self._block_count + item_ids // BLOCK_ITEMS
        block_starts = np.unique(block_keys, return_index=True)[1]
        self._blocks = _group_by_row(
            item_ids[block_starts] // BLOCK_ITEMS,
            term_ids[block_starts],
            len(self.terms),
        )
        self._block_maxima = np.maximum.reduceat(self._impacts, block_starts)

    def promising(self, queries: RaggedArray) -> np.ndarray:
        """Return indices of queries (rows of term ids) not pruned by WAND's term or block bounds."""
        rows = np.flatnonzero(
            queries.sums(self._term_maxima[queries.values])
            >= _THRESHOLD_TOLERANCE_FACTOR
        )
        queries = queries.take(rows).distinct()
        starts, stops = (
            self._blocks.offsets[queries.values + shift] for shift in (0, 1)
        )
        is_frequent = stops - starts > _SCREENED_BLOCKS
        frequent_bounds = queries.sums(self._term_maxima[queries.values] * is_frequent)
        entries = RaggedArray.of_ranges(
            starts, np.where(is_frequent, 0, stops - starts)
        )
        query_ids = queries.owners[entries.owners]
        block_ids = self._blocks.values[entries.values]
        keys, key_indices = np.unique(
            query_ids * self._block_count + block_ids, return_inverse=True
        )
        bounds = np.bincount(key_indices, self._block_maxima[entries.values])
        max_bounds = _group_by_row(bounds, keys // self._block_count, len(rows)).reduce(
            np.maximum, bounds
        )
        return rows[frequent_bounds + max_bounds >= _THRESHOLD_TOLERANCE_FACTOR]

    def search(self, query: np.ndarray) -> Iterator[tuple[int, float]]:
        """Yield ``(item, score)`` for each item whose BM25 score for ``query`` meets its threshold."""
        item_ids = self._postings.values
        offsets = self._postings.offsets
        cursors = [
            (item_ids[offsets[term]], offsets[term], term) for term in np.unique(query)
        ]
        while True:
            cursors.sort()
            bounds = list(accumulate(self._term_maxima[term] for _, _, term in cursors))
            if not cursors or bounds[-1] < _THRESHOLD_TOLERANCE_FACTOR:
                return
            pivot = cursors[bisect_left(bounds, _THRESHOLD_TOLERANCE_FACTOR)][0]
            split = bisect_left(cursors, (pivot + 1,))
            leading, cursors = cursors[:split], cursors[split:]
            block = pivot // BLOCK_ITEMS
            if (
                sum(self._block_maximum(term, block) for _, _, term in leading)
                < _THRESHOLD_TOLERANCE_FACTOR
            ):
                target = min(
                    [(block + 1) * BLOCK_ITEMS, *[item for item, _, _ in cursors[:1]]]
                )
            elif leading[0][0] < pivot:
                target = pivot
            else:
                target = pivot + 1
                score = sum(self._impacts[pos] for _, pos, _ in leading)
                if score >= _THRESHOLD_TOLERANCE_FACTOR:
                    yield int(pivot), float(score * self.thresholds[pivot])
            for _, pos, term in leading:
                if (
                    pos := bisect_left(item_ids, target, pos, offsets[term + 1])
                ) < offsets[term + 1]:
                    cursors.append((item_ids[pos], pos, term))

    def _block_maximum(self, term: int, block: int) -> float:
        start, stop = self._blocks.offsets[term : term + 2]
        pos = bisect_left(self._blocks.values, block, start, stop)
        return (
            self._block_maxima[pos]
            if pos < stop and self._blocks.values[pos] == block
            else 0.0
        )
