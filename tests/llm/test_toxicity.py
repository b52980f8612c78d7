"""The toxic words in this file are synthetic test data."""

import numpy as np

from flagfall.llm import queries
from flagfall.llm.arrays import RaggedArray
from flagfall.llm.toxicity import (
    CATEGORY_SEEDS,
    fit_classifier_chain,
    fit_toxicity_model,
    score_toxicity,
)
from tests.llm.corpus import make_documents_df, random_prose, make_df
from tests.support import assert_same_rows

LABELS_SCHEMA = "doc_id long, insult int, threat int"


def test_recall_and_false_positive_rate_on_held_out_documents(spark, sample_dir):
    docs, labels = (
        queries.read_table(spark, sample_dir, name) for name in ("documents", "labels")
    )
    model = fit_toxicity_model(
        docs, labels.where("doc_id % 3 != 0"), seeds=CATEGORY_SEEDS
    )
    rows = (
        score_toxicity(docs, model)
        .join(labels.where("doc_id % 3 = 0"), "doc_id")
        .collect()
    )
    assert model.categories == ("insult", "contempt", "toxic")
    assert np.mean([row.flagged for row in rows if row.toxic]) > 0.5
    assert np.mean([row.flagged for row in rows if not row.toxic]) < 0.02


def test_detects_each_category_in_edge_case_rows(spark, dice):
    labels = [
        (doc_id, int(doc_id % 4 == 0), int(doc_id % 5 == 0)) for doc_id in range(300)
    ]
    train_docs = [
        (i, random_prose(dice) + " Grobnik!" * insult + " Zarkle." * threat)
        for i, insult, threat in labels
    ]
    model = fit_toxicity_model(
        make_documents_df(spark, [*train_docs, (300, None)], "insult"),
        make_df(
            spark, [*labels, (300, 0, 0), (None, 1, 1), (1, None, None)], LABELS_SCHEMA
        ),
        categories=["insult", "threat"],
    )
    rows = [
        (1, None),
        (2, ""),
        (3, random_prose(dice, 20_000)),
        (4, random_prose(dice, 20_000) + " GROBNIK"),
    ]
    rows += [(None, "zarkle")] * 2
    scored = score_toxicity(make_documents_df(spark, rows, "flagged", "chances"), model)
    actual = scored.selectExpr(
        "doc_id", "insult_score > 0.5", "threat_score > 0.5", "flagged"
    )
    non_toxic_rows = [(doc_id, False, False, False) for doc_id in (1, 2, 3)]
    assert_same_rows(
        actual,
        [*non_toxic_rows, (4, True, False, True), *[(None, False, True, True)] * 2],
    )


def test_learns_toxicity_from_term_frequency(spark, dice):
    train_docs = [
        (i, random_prose(dice) + " Grobnik." * (3 if i % 4 == 0 else 1))
        for i in range(300)
    ]
    labels = make_df(
        spark, [(i, int(i % 4 == 0), 0) for i in range(300)], LABELS_SCHEMA
    )
    model = fit_toxicity_model(make_documents_df(spark, train_docs), labels, ["insult"])
    rows = [
        (term_count, random_prose(dice) + " grobnik" * term_count)
        for term_count in (0, 1, 3, 50)
    ]
    actual = score_toxicity(make_documents_df(spark, rows), model).select(
        "doc_id", "flagged"
    )
    assert_same_rows(actual, [(0, False), (1, False), (3, True), (50, True)])


def test_chain_relies_on_previous_classifier_only_if_it_generalises():
    labels = np.arange(400) % 3 // 2
    folds = np.arange(400) % 4
    ones = np.ones(400, int)

    def fit_chain_weight(terms: np.ndarray) -> float:
        weights = fit_classifier_chain(
            RaggedArray.of_lengths(terms, ones),
            np.array([labels] * 2),
            folds,
            ones / 10,
        )
        return weights[1][-1]

    assert (
        fit_chain_weight(terms=labels) > 3
        and abs(fit_chain_weight(terms=np.arange(400))) < 1
    )


def test_flags_nothing_without_training_labels(spark):
    empty_df = make_documents_df(spark, [])
    model = fit_toxicity_model(
        empty_df, make_df(spark, [], LABELS_SCHEMA), ["insult", "threat"]
    )
    assert (
        not score_toxicity(make_documents_df(spark, [(1, "a")]), model).first().flagged
    )
    assert score_toxicity(empty_df, model).count() == 0
