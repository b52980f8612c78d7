"""Classify text quality with an additive model over document-level statistics."""

import string

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, col

from flagfall.llm.additive_model import AdditiveModel, fit_additive_model
from flagfall.llm.arrays import (
    RaggedArray,
    hash_ngrams,
    find_byte_spans,
    split_on_whitespace,
    text_bytes,
    iter_text_chunks,
)
from flagfall.llm.frames import sample_labelled_texts

# Each class yields one feature: the fraction of a text's bytes that belong to it.
_BYTE_CLASSES = {
    "capitals": string.ascii_uppercase.encode(),
    "small_letters": string.ascii_lowercase.encode(),
    "digits": string.digits.encode(),
    "full_stops": b".",
    "commas": b",;:",
    "exclamations": b"!?",
    "symbols": b"#$%&*+/<=>@[\\]^_`{|}~",
    "blanks": b" \t",
    "non_ascii": bytes(range(128, 256)),
}
_SENTENCE_END_BYTES = list(b".!?\"'")


def _safe_divide(numerator: np.ndarray, denominator: np.ndarray) -> np.ndarray:
    return numerator / np.maximum(denominator, 1)


def _duplicate_fraction(hashes: RaggedArray) -> np.ndarray:
    return _safe_divide(hashes.lengths - hashes.distinct().lengths, hashes.lengths)


def _extract_byte_features(texts: RaggedArray) -> dict[str, np.ndarray]:
    sizes = texts.lengths - 1
    counts = np.array(
        [np.bincount(texts[row][:-1], minlength=256) for row in range(len(texts))]
    )
    frequencies = _safe_divide(counts, sizes[:, None])
    return {
        "log_bytes": np.log1p(sizes),
        "byte_entropy": -(frequencies * np.log2(frequencies + (frequencies == 0))).sum(
            axis=1
        ),
    } | {
        name: _safe_divide(counts[:, list(byte_class)].sum(axis=1), sizes)
        for name, byte_class in _BYTE_CLASSES.items()
    }


def _extract_word_features(texts: RaggedArray) -> dict[str, np.ndarray]:
    spans = split_on_whitespace(texts)
    words, sizes = spans.hashes(), spans.sizes
    vocabulary, word_counts = words.counted()
    repeats_previous = words.values == np.roll(words.values, 1)
    repeats_previous[words.offsets[:-1][words.lengths > 0]] = False

    def mean(per_word: np.ndarray) -> np.ndarray:
        return _safe_divide(words.sums(per_word), words.lengths)

    return {
        "log_words": np.log1p(words.lengths),
        "log_word_size": np.log1p(mean(sizes)),
        "word_size_spread": np.log1p(np.maximum(mean(sizes**2) - mean(sizes) ** 2, 0)),
        "short_words": mean(sizes <= 3),
        "long_words": mean(sizes >= 16),
        "echoed_words": mean(repeats_previous),
        "commonest_word": _safe_divide(
            vocabulary.reduce(np.maximum, word_counts - 1), words.lengths
        ),
        "repeated_words": _safe_divide(
            words.lengths - vocabulary.lengths, words.lengths
        ),
        "repeated_pairs": _duplicate_fraction(hash_ngrams(words, 2)),
        "repeated_phrases": _duplicate_fraction(hash_ngrams(words, 5)),
    }


def _extract_line_features(texts: RaggedArray) -> dict[str, np.ndarray]:
    lines = find_byte_spans(
        texts, (texts.values != ord("\n")) & (texts.values != ord("\r"))
    )
    starts = lines.starts
    ends_sentence = np.isin(
        texts.values[starts.values + lines.sizes - 1], _SENTENCE_END_BYTES
    )
    return {
        "log_line_size": np.log1p(
            _safe_divide(starts.sums(lines.sizes), starts.lengths)
        ),
        "finished_lines": _safe_divide(starts.sums(ends_sentence), starts.lengths),
        "repeated_lines": _duplicate_fraction(lines.hashes()),
    }


def extract_text_features(texts: pa.Array) -> np.ndarray:
    """Return a feature matrix with one row per text. Null and empty texts produce all zeros."""
    feature_chunks = []
    for chunk_bytes in map(text_bytes, iter_text_chunks(texts)):
        features = (
            _extract_byte_features(chunk_bytes)
            | _extract_word_features(chunk_bytes)
            | _extract_line_features(chunk_bytes)
        )
        feature_chunks.append(np.column_stack(list(features.values())))
    return np.concatenate(feature_chunks)


def fit_quality_model(
    docs: DataFrame, labels: DataFrame, max_training_rows: int = 40_000
) -> AdditiveModel:
    """Train a model to predict ``labels.quality`` (1 = good) from ``docs``, joined on ``doc_id``.

    Spark computes features for up to ``max_training_rows`` labelled documents, and only these small
    feature vectors are collected to the driver. Null and conflicting labels are ignored. With no
    labels, every text scores 0.5, so none is rejected at the default threshold.
    """

    @arrow_udf("array<double>")
    def extract_features(texts: pa.Array) -> pa.Array:
        return pa.array(list(extract_text_features(texts)))

    sample = sample_labelled_texts(docs, labels, ["quality"], max_training_rows)
    table = sample.select(
        "doc_id", "quality", extract_features("text").alias("features")
    ).toArrow()
    table = table.sort_by("doc_id")
    return fit_additive_model(
        np.array(table["features"].to_pylist()), table["quality"].to_numpy()
    )


def _predict_quality(model: AdditiveModel) -> Column:
    @arrow_udf("double")
    def predict(texts: pa.Array) -> pa.Array:
        return pa.array(model.probabilities(extract_text_features(texts)))

    return predict("text")


def score_quality(
    docs: DataFrame, model: AdditiveModel, threshold: float = 0.5
) -> DataFrame:
    """Add ``score``, the probability that a text is high quality, and ``predicted`` (1 or 0).

    The score depends only on ``text``, which is never truncated; null is treated as empty. All rows
    are preserved, including duplicates, and no shuffle is needed. Existing ``score`` and
    ``predicted`` columns are overwritten.
    """
    scored = docs.withColumn("score", _predict_quality(model))
    return scored.withColumn("predicted", (col("score") >= threshold).cast("int"))


def drop_low_quality(
    docs: DataFrame, model: AdditiveModel, threshold: float = 0.5
) -> DataFrame:
    """Keep the rows of ``docs`` that score at least ``threshold``, with their columns unchanged."""
    return docs.where(_predict_quality(model) >= threshold)
