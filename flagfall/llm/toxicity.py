"""Score toxicity categories with a classifier chain (Read, Pfahringer, Holmes and Frank, 2011).

Each category has a logistic regression model over word and stem frequencies and the predicted
probabilities of the preceding categories. Training uses out-of-fold predictions for those
probabilities, so later models weight them according to how well they generalize to unseen texts.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_max,
    arrow_udf,
    col,
    count,
    desc,
    explode_outer,
    lit,
    ln,
    pmod,
    struct,
    when,
    xxhash64,
)

from flagfall.llm.arrays import (
    HashIndex,
    RaggedArray,
    plain_words,
    sigmoid,
    iter_text_chunks,
)
from flagfall.llm.frames import sample_labelled_texts, settled, unpack_doc
from flagfall.llm.optimize import minimize
from flagfall.sources.scratch import scratch_scope

# English seed words that assign a subcategory to a text already labelled as toxic.
CATEGORY_SEEDS = {
    "insult": "clown dumb fool idiot imbecile jerk loser moron stupid".split(),
    "contempt": "disgusting filth garbage pathetic scum subhuman trash vermin worthless".split(),
}

_STEM_BYTES = 5

# Each occurrence of a word or stem up to this cap is a separate term, as a single one may be benign.
_MAX_TERM_FREQUENCY = 3

# L2 penalty on the intercept and on the weights of preceding categories.
_L2_PENALTY = 0.1

# Minimum log-likelihood gain and odds ratio a term needs in some category to enter the vocabulary.
# Common words can pass the first threshold on frequency alone.
_MIN_EVIDENCE, _MIN_ODDS_RATIO = 3.0, 3.0


def _extract_terms(texts: pa.Array, vocabulary: HashIndex | None = None) -> RaggedArray:
    """Extract one term per occurrence of each word and stem in each text, up to the frequency cap.
    Terms are returned as hashes, or as indices into ``vocabulary`` if given."""
    chunks = []
    for spans in map(plain_words, iter_text_chunks(texts)):
        hash_pairs = np.column_stack(
            [spans.hashes().values, spans.hashes(_STEM_BYTES).values]
        )
        # A short word is its own stem and must not be counted twice.
        keep_mask = spans.sizes[:, None] > [0, _STEM_BYTES]
        words, counts = (
            RaggedArray(hash_pairs.ravel(), 2 * spans.starts.offsets)
            .where(keep_mask.ravel())
            .counted()
        )
        occurrences = RaggedArray.of_ranges(0, np.minimum(counts, _MAX_TERM_FREQUENCY))
        hashes = words.values[occurrences.owners] + occurrences.values.astype(np.uint64)
        terms = RaggedArray(hashes, occurrences.offsets[words.offsets])
        chunks.append(terms if vocabulary is None else vocabulary.known(terms))
    return RaggedArray.concatenate(chunks)


def _predict_probabilities(
    weights: np.ndarray, terms: RaggedArray, features: np.ndarray
) -> np.ndarray:
    """Predict one category. ``weights`` covers the terms, then the columns of ``features``."""
    return sigmoid(
        terms.sums(weights[terms.values]) + features @ weights[-features.shape[1] :]
    )


def _fit_chain_classifier(
    terms: RaggedArray, features: np.ndarray, labels: np.ndarray, penalties: np.ndarray
) -> np.ndarray:
    rows, n_terms = terms.owners, len(penalties)

    def gradient(weights: np.ndarray) -> np.ndarray:
        errors = _predict_probabilities(weights, terms, features) - labels
        return np.concatenate(
            [np.bincount(terms.values, errors[rows], n_terms), errors @ features]
        )

    prior = np.zeros(n_terms + features.shape[1])
    prior[n_terms] = np.log((labels.sum() + 0.1) / (len(labels) - labels.sum() + 1))
    return minimize(
        gradient, prior, np.append(penalties, [_L2_PENALTY] * features.shape[1])
    )


def fit_classifier_chain(
    terms: RaggedArray, labels: np.ndarray, folds: np.ndarray, penalties: np.ndarray
) -> list[np.ndarray]:
    """Fit weights for each row of ``labels`` in order, with per-term L2 ``penalties``."""
    features = np.ones((len(terms), 1))
    chain_weights = []
    for y in labels:
        chain_weights.append(_fit_chain_classifier(terms, features, y, penalties))
        oof_probs = np.zeros(len(terms))
        for fold in np.unique(folds) if len(chain_weights) < len(labels) else ():
            test = np.flatnonzero(folds == fold)
            train = np.flatnonzero(folds != fold)
            weights = _fit_chain_classifier(
                terms.take(train), features[train], y[train], penalties
            )
            oof_probs[test] = _predict_probabilities(
                weights, terms.take(test), features[test]
            )
        features = np.column_stack([features, oof_probs])
    return chain_weights


@dataclass(frozen=True)
class ToxicityModel:
    categories: tuple[str, ...]
    vocabulary: HashIndex
    links: list[np.ndarray]

    def probabilities(self, texts: pa.Array) -> np.ndarray:
        """Return predicted probabilities with one row per text and one column per category."""
        terms = _extract_terms(texts, self.vocabulary)
        features = np.ones((len(texts), 1))
        for weights in self.links:
            features = np.column_stack(
                [features, _predict_probabilities(weights, terms, features)]
            )
        return features[:, 1:]


def _select_discriminative_terms(
    sample: DataFrame, categories: Sequence[str], limit: int
) -> tuple[HashIndex, np.ndarray]:
    """Return up to ``limit`` terms most indicative of a category, and their log-likelihood gains."""

    @arrow_udf("array<long>")
    def hash_terms(texts: pa.Array) -> pa.Array:
        return _extract_terms(texts).to_arrow(np.int64)

    terms = sample.select(hash_terms("text").alias("terms"), *categories)
    counts = settled(
        terms.select(explode_outer("terms").alias("term"), *categories)
        .groupBy("term")
        .agg(
            count("term").alias("texts"),
            *[F.sum(name).alias(name) for name in categories],
        )
        .where("texts > 0"),
        "term-counts",
    )
    priors = counts.agg(
        *[(F.sum(name) + 1) / (F.sum("texts") + 2) for name in categories]
    ).first()

    def log_likelihood_gain(name: str, prior: float) -> Column:
        rate = (col(name) + prior) / (col("texts") + 1)
        kl_divergence = rate * ln(rate / prior) + (1 - rate) * ln(
            (1 - rate) / (1 - prior)
        )
        odds_ratio = rate / (1 - rate) * (1 - prior) / prior
        return when(odds_ratio >= _MIN_ODDS_RATIO, col("texts") * kl_divergence)

    gains = [
        log_likelihood_gain(name, prior or 0.5)
        for name, prior in zip(categories, priors)
    ]
    scored = counts.select("term", array_max(array(*gains)).alias("evidence"))
    ranked = scored.where(col("evidence") > _MIN_EVIDENCE).orderBy(
        desc("evidence"), "term"
    )
    top_terms = ranked.limit(limit).toArrow()
    term_hashes = top_terms["term"].to_numpy().view(np.uint64)
    return (
        HashIndex(term_hashes),
        top_terms["evidence"].to_numpy()[term_hashes.argsort()],
    )


@scratch_scope()
def fit_toxicity_model(
    docs: DataFrame,
    labels: DataFrame,
    categories: Sequence[str] = ("toxic",),
    seeds: Mapping[str, Sequence[str]] | None = None,
    max_training_rows: int = 40_000,
    max_terms: int = 8192,
    folds: int = 4,
) -> ToxicityModel:
    """Fit a chain on ``docs.text`` to predict the 0/1 ``categories`` of ``labels``, in that order.

    If the labels only say whether a text is toxic, ``seeds`` prepends subcategories to the chain:
    a text belongs to one if it has any positive label and contains one of its seed words.

    At most ``max_training_rows`` labelled documents are used. Texts are collected to the driver
    only as indices into the ``max_terms`` most discriminative terms. Null and conflicting labels
    are ignored. If there are no labels, no text is flagged.
    """
    seeds = seeds or {}
    is_toxic = array_contains(array(*categories), 1)
    seed_conditions = {
        name: is_toxic & col("text").rlike(rf"(?iU)\b(?:{'|'.join(words)})\b")
        for name, words in seeds.items()
    }
    sample = sample_labelled_texts(
        docs, labels, list(categories), max_training_rows
    ).withColumns(
        {
            name: when(condition, 1).otherwise(0)
            for name, condition in seed_conditions.items()
        }
    )
    sample = settled(sample, "labelled-texts")
    label_cols = (*seeds, *categories)
    vocabulary, gains = _select_discriminative_terms(sample, label_cols, max_terms)

    @arrow_udf("array<int>")
    def index_terms(texts: pa.Array) -> pa.Array:
        return _extract_terms(texts, vocabulary).to_arrow(np.int32)

    # Assign duplicate texts to the same fold to prevent leakage between folds.
    fold = pmod(xxhash64("text"), lit(folds)).alias("fold")
    table = sample.select(
        "doc_id", *label_cols, fold, index_terms("text").alias("terms")
    ).toArrow()
    table = table.sort_by("doc_id")
    targets = np.array([table[name].to_numpy() for name in label_cols])
    terms = RaggedArray.from_arrow(table["terms"])
    # Many terms just above the threshold are selected by chance, so regularize them the most.
    weights = fit_classifier_chain(
        terms, targets, table["fold"].to_numpy(), (_MIN_EVIDENCE / gains) ** 2
    )
    return ToxicityModel(label_cols, vocabulary, weights)


def score_toxicity(
    docs: DataFrame, model: ToxicityModel, threshold: float = 0.5
) -> DataFrame:
    """Add a ``<category>_score`` per category, and ``flagged`` if any reaches ``threshold``.

    Texts are not truncated, and a toxic word has the same weight regardless of text length. Null
    and empty texts score like a text with no vocabulary terms. All rows are returned, including
    duplicates, without a shuffle. Existing columns with the output names are replaced.
    """

    @arrow_udf("array<double>")
    def predict(texts: pa.Array) -> pa.Array:
        return pa.array(list(model.probabilities(texts)))

    predictions = docs.select(
        struct("*").alias("doc"), predict("text").alias("chances")
    )
    scores = {
        f"{name}_score": col("chances")[i] for i, name in enumerate(model.categories)
    }
    return unpack_doc(predictions, **scores, flagged=array_max("chances") >= threshold)
