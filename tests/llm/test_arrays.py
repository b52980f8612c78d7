"""Test the vectorized text helpers against plain Python equivalents."""

import re

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from flagfall.llm.arrays import (
    HashIndex,
    hash_ngrams,
    plain_words,
    split_on_whitespace,
    text_bytes,
    iter_text_chunks,
)

TEXTS = st.lists(
    st.none() | st.text("ab\0é漢 \t\n", max_size=40), min_size=1, max_size=6
)


@settings(deadline=None)
@given(TEXTS, st.integers(1, 4))
def test_ngram_hashes_match_iff_words_match(texts, ngram_size):
    spans = split_on_whitespace(text_bytes(pa.array(texts, pa.string())))
    hashes = hash_ngrams(spans.hashes(), ngram_size, keep_short=True)
    hash_ngram_pairs = set()
    for row, text in enumerate(texts):
        words = re.findall(r"[^ \t\n]+", text or "")
        starts = range(max(len(words) - ngram_size + 1, bool(words)))
        hash_ngram_pairs.update(
            zip(
                hashes[row],
                [tuple(words[i : i + ngram_size]) for i in starts],
                strict=True,
            )
        )
        assert hashes.distinct()[row].tolist() == sorted(set(hashes[row].tolist()))
    assert (
        len(hash_ngram_pairs)
        == len(dict(hash_ngram_pairs))
        == len({ngram for _, ngram in hash_ngram_pairs})
    )


def test_plain_words_ignores_case_and_punctuation():
    hashes = plain_words(pa.array(["“Été”—A b, «C»。", "été a b c"])).hashes()
    assert len(hashes[0]) == 4 and hashes[0].tolist() == hashes[1].tolist()


def test_chunking_does_not_split_texts():
    texts = ["x" * 700_000, None, "", *["y" * 100_000] * 9]
    chunks = list(iter_text_chunks(pa.array(texts)))
    assert len(chunks) > 1 and pa.concat_arrays(chunks).to_pylist() == texts


@given(st.sets(st.integers(0, 2**64 - 1)), st.lists(st.integers(0, 2**64 - 1)))
def test_hash_index_finds_only_indexed_hashes(indexed_hashes, other_hashes):
    sorted_hashes = sorted(indexed_hashes)
    query_hashes = [*indexed_hashes, *other_hashes]
    positions = HashIndex(np.array(sorted_hashes, np.uint64)).find(
        np.array(query_hashes, np.uint64)
    )
    assert positions.tolist() == [
        sorted_hashes.index(h) if h in indexed_hashes else -1 for h in query_hashes
    ]
