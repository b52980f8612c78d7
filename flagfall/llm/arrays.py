"""Vectorised views of the texts in an Arrow batch: bytes, hashed words and hashed n-grams."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

Batches = Iterator[pa.RecordBatch]

# Texts are processed in chunks of about this size to keep temporary arrays in the CPU cache.
CHUNK_BYTES = 2**19

_LOW_BYTE_MASKS = np.array([2 ** (8 * count) - 1 for count in range(9)], np.uint64)
_IS_NON_WHITESPACE = np.array([not bytes([byte]).isspace() for byte in range(256)])
_IS_ALPHANUMERIC = np.array([byte > 127 or chr(byte).isalnum() for byte in range(256)])

# The increment and multipliers of the SplitMix64 generator.
_GOLDEN, _MIX_1, _MIX_2 = np.uint64(
    [0x9E3779B97F4A7C15, 0xBF58476D1CE4E5B9, 0x94D049BB133111EB]
)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the bijective SplitMix64 finaliser to 64-bit integers."""
    values = (values ^ (values >> 30)) * _MIX_1
    values = (values ^ (values >> 27)) * _MIX_2
    return values ^ (values >> 31)


def sigmoid(logits: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(0.5 * logits)


def iter_chunks(
    batches: Iterable[pa.RecordBatch], column: str, chunk_bytes: int = CHUNK_BYTES
) -> Batches:
    """Split batches at row boundaries into chunks with about ``chunk_bytes`` bytes of ``column``."""
    for batch in filter(len, batches):
        # Add a fixed per-row overhead so that long runs of empty texts are also split.
        end_offsets = np.cumsum(
            pc.binary_length(batch[column]).fill_null(0).to_numpy() + 64
        )
        boundaries = np.flatnonzero(np.diff(end_offsets // chunk_bytes)) + 1
        for start, stop in pairwise([0, *boundaries, len(batch)]):
            yield batch.slice(start, stop - start)


def iter_text_chunks(texts: pa.Array) -> Iterator[pa.Array]:
    """Split a single text array into chunks using :func:`iter_chunks`."""
    return (
        chunk["text"]
        for chunk in iter_chunks([pa.record_batch({"text": texts})], "text")
    )


def align_to_schema(batch: pa.RecordBatch, schema: pa.Schema) -> pa.RecordBatch:
    """Order the columns of ``batch`` to match ``schema``, filling missing columns with nulls."""
    null_columns = {field.name: pa.nulls(len(batch), field.type) for field in schema}
    return pa.record_batch(null_columns | dict(zip(batch.column_names, batch.columns)))


@dataclass(frozen=True)
class RaggedArray:
    """Variable-length rows: row ``i`` is ``values[offsets[i]:offsets[i + 1]]``."""

    values: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of_lengths(cls, values: np.ndarray, lengths: np.ndarray) -> RaggedArray:
        return cls(values, np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)]))

    @classmethod
    def of_ranges(cls, starts: np.ndarray | int, lengths: np.ndarray) -> RaggedArray:
        """Build an array whose row ``i`` is ``range(starts[i], starts[i] + lengths[i])``."""
        shifts = np.repeat(starts - np.cumsum(lengths) + lengths, lengths)
        return cls.of_lengths(np.arange(len(shifts)) + shifts, lengths)

    @classmethod
    def concatenate(cls, arrays: list[RaggedArray]) -> RaggedArray:
        lengths = np.concatenate([array.lengths for array in arrays])
        return cls.of_lengths(
            np.concatenate([array.values for array in arrays]), lengths
        )

    @classmethod
    def from_arrow(cls, list_array: pa.Array | pa.ChunkedArray) -> RaggedArray:
        lengths = pc.list_value_length(list_array).to_numpy()
        return cls.of_lengths(pc.list_flatten(list_array).to_numpy(), lengths)

    def to_arrow(self, dtype: type) -> pa.ListArray:
        return pa.ListArray.from_arrays(
            self.offsets.astype(np.int32), self.values.astype(dtype)
        )

    def __len__(self) -> int:
        return len(self.offsets) - 1

    def __getitem__(self, row: int) -> np.ndarray:
        return self.values[self.offsets[row] : self.offsets[row + 1]]

    @property
    def lengths(self) -> np.ndarray:
        return np.diff(self.offsets)

    @property
    def owners(self) -> np.ndarray:
        """The row index of each value."""
        return np.repeat(np.arange(len(self)), self.lengths)

    def take(self, rows: np.ndarray) -> RaggedArray:
        indices = RaggedArray.of_ranges(
            self.offsets[rows], self.offsets[rows + 1] - self.offsets[rows]
        )
        return RaggedArray(self.values[indices.values], indices.offsets)

    def where(self, mask: np.ndarray) -> RaggedArray:
        """Filter values by a boolean ``mask``, preserving the number of rows."""
        indices = np.flatnonzero(mask)
        return RaggedArray(self.values[indices], np.searchsorted(indices, self.offsets))

    def reduce(self, ufunc: np.ufunc, values: np.ndarray) -> np.ndarray:
        """Aggregate ``values``, aligned with ``self.values``, by row. Empty rows reduce to 0."""
        is_nonempty = self.lengths > 0
        reduced = ufunc.reduceat(values, self.offsets[:-1][is_nonempty])
        result = np.zeros(len(self), reduced.dtype)
        result[is_nonempty] = reduced
        return result

    def sums(self, values: np.ndarray) -> np.ndarray:
        return self.reduce(np.add, values)

    def counted(self) -> tuple[RaggedArray, np.ndarray]:
        """Return each row's distinct values in ascending order, and their counts within the row."""
        values = self.values.copy()
        for start, stop in pairwise(self.offsets.tolist()):
            values[start:stop].sort()
        is_run_start = np.ones(len(values) + 1, bool)
        is_run_start[1:-1] = values[1:] != values[:-1]
        is_run_start[self.offsets] = True
        run_starts = np.flatnonzero(is_run_start)
        return RaggedArray(
            values[run_starts[:-1]], np.searchsorted(run_starts, self.offsets)
        ), np.diff(run_starts)

    def distinct(self) -> RaggedArray:
        return self.counted()[0]


@dataclass(frozen=True)
class Spans:
    """Byte ranges in a buffer, such as words or lines, with one row of ``starts`` per text."""

    data: np.ndarray
    starts: RaggedArray
    sizes: np.ndarray

    def hashes(self, max_bytes: int | None = None) -> RaggedArray:
        """Return a 64-bit hash of each span, optionally limited to its first ``max_bytes``."""
        starts = self.starts.values
        sizes = self.sizes if max_bytes is None else np.minimum(self.sizes, max_bytes)
        padded = np.concatenate([self.data, np.zeros(8, np.uint8)])
        uint64_view = np.ndarray(len(self.data), "<u8", padded, strides=(1,))

        def hash_blocks(positions: np.ndarray, remaining: np.ndarray) -> np.ndarray:
            blocks = uint64_view[positions] & _LOW_BYTE_MASKS[np.minimum(remaining, 8)]
            return mix64(blocks + remaining.astype(np.uint64) * _GOLDEN)

        hashes = hash_blocks(starts, sizes)
        long_spans = np.flatnonzero(sizes > 8)
        tail_blocks = RaggedArray.of_ranges(1, (sizes[long_spans] - 1) // 8)
        spans = long_spans[tail_blocks.owners]
        offsets = 8 * tail_blocks.values
        hashes[long_spans] += tail_blocks.sums(
            hash_blocks(starts[spans] + offsets, sizes[spans] - offsets)
        )
        return RaggedArray(hashes, self.starts.offsets)


def text_bytes(texts: pa.Array) -> RaggedArray:
    """Return each text's UTF-8 bytes with a trailing newline. Nulls are treated as empty."""
    terminated = pc.binary_join_element_wise(
        texts.cast(pa.string()).fill_null(""), "", "\n"
    )
    lengths = pc.binary_length(terminated).to_numpy()
    return RaggedArray.of_lengths(
        np.frombuffer(terminated.buffers()[2], np.uint8, lengths.sum()), lengths
    )


def find_byte_spans(texts: RaggedArray, mask: np.ndarray) -> Spans:
    """Find the maximal runs of bytes selected by ``mask``, which must be false for newlines."""
    boundaries = np.flatnonzero(np.diff(mask, prepend=False))
    starts = RaggedArray(
        boundaries[::2].copy(), np.searchsorted(boundaries[::2], texts.offsets)
    )
    return Spans(texts.values, starts, boundaries[1::2] - starts.values)


def split_on_whitespace(texts: RaggedArray) -> Spans:
    """Split texts on ASCII whitespace, keeping punctuation."""
    return find_byte_spans(texts, _IS_NON_WHITESPACE.take(texts.values))


def plain_words(texts: pa.Array) -> Spans:
    """Tokenise each text into lowercase words, dropping punctuation."""
    lowercased = text_bytes(pc.utf8_lower(texts))
    data = lowercased.values
    is_word_byte = _IS_ALPHANUMERIC.take(data)
    # UTF-8 prefixes: C2 for Latin-1 symbols, E2 80 for general punctuation, E3 80 for CJK punctuation.
    latin_starts = np.flatnonzero(data == 0xC2)
    three_byte_starts = np.flatnonzero((data | 1) == 0xE3)
    is_word_byte[latin_starts[:, None] + np.arange(2)] = False
    is_word_byte[
        three_byte_starts[data[three_byte_starts + 1] == 0x80, None] + np.arange(3)
    ] = False
    return find_byte_spans(lowercased, is_word_byte)


def hash_ngrams(words: RaggedArray, n: int, keep_short: bool = False) -> RaggedArray:
    """Hash the word n-grams of each row, in order.

    With ``keep_short``, a non-empty row of fewer than ``n`` words produces one hash of all of them.
    """
    remaining = np.repeat(words.offsets[1:], words.lengths) - np.arange(
        len(words.values)
    )
    hashes = words.values.copy()
    for step in range(1, n):
        hashes *= _MIX_1
        hashes[:-step] += words.values[step:] * (remaining[:-step] > step)
    mask = remaining >= n
    if keep_short:
        mask[words.offsets[:-1][words.lengths > 0]] = True
    return RaggedArray(mix64(hashes), words.offsets).where(mask)


class HashIndex:
    """Maps a fixed set of hashes to dense ids in ascending order, with vectorised lookup."""

    def __init__(self, hashes: np.ndarray):
        self.hashes = np.unique(hashes)
        # A prefilter on the leading bits rejects most misses before the binary search.
        prefix_bits = len(self.hashes).bit_length() + 3
        self._shift = 64 - prefix_bits
        self._occupied = np.zeros(2**prefix_bits, bool)
        self._occupied[self.hashes >> self._shift] = True

    def __len__(self) -> int:
        return len(self.hashes)

    def find(self, hashes: np.ndarray) -> np.ndarray:
        """Return the id of each hash, or -1 if it is not in the index."""
        ids = np.full(len(hashes), -1)
        candidates = np.flatnonzero(
            self._occupied.take((hashes >> self._shift).view(np.int64))
        )
        positions = np.searchsorted(self.hashes[:-1], hashes[candidates])
        ids[candidates] = np.where(
            self.hashes[positions] == hashes[candidates], positions, -1
        )
        return ids

    def known(self, hashes: RaggedArray) -> RaggedArray:
        """Map each row's hashes to ids, dropping those that are not in the index."""
        ids = self.find(hashes.values)
        return RaggedArray(ids, hashes.offsets).where(ids >= 0)
