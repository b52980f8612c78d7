import zlib

import numpy as np
from pyspark.sql.functions import col, when

from flagfall.llm import queries
from flagfall.llm.additive_model import fit_additive_model
from flagfall.llm.frames import sample_labelled_texts
from flagfall.llm.quality import drop_low_quality, fit_quality_model, score_quality
from tests.llm.corpus import make_documents_df, random_prose, make_df
from tests.support import assert_same_rows, column, get_physical_plan

LABELS_SCHEMA = "doc_id long, quality int"


def test_pairwise_terms_learn_feature_interactions():
    features = np.random.default_rng(0).uniform(-1, 1, (6000, 4))
    labels = (features[:, 1] * features[:, 3] > 0).astype(int)

    def compute_accuracy(num_pairs: int) -> float:
        model = fit_additive_model(features[:4000], labels[:4000], num_pairs)
        return np.mean((model.probabilities(features[4000:]) >= 0.5) == labels[4000:])

    assert compute_accuracy(num_pairs=0) < 0.6 and compute_accuracy(num_pairs=1) > 0.95


def test_held_out_documents_are_classified_accurately(spark, sample_dir):
    labels_df = queries.read_table(spark, sample_dir, "labels")
    rows = (
        queries.quality_scores(spark, sample_dir)
        .join(labels_df, "doc_id", "left")
        .collect()
    )
    assert len(rows) == queries.read_table(spark, sample_dir, "documents").count()
    assert all(
        row.held_out == (zlib.crc32(b"%d" % row.doc_id) % 3 == 1) for row in rows
    )
    for label in (0, 1):
        is_correct = [
            row.predicted == label
            for row in rows
            if row.held_out and row.quality == label
        ]
        assert np.mean(is_correct) > 0.95


def test_held_out_labels_do_not_leak_into_scores(spark, sample_dir, tmp_path):
    baseline_df = queries.quality_scores(spark, sample_dir)
    labels_df = queries.read_table(spark, sample_dir, "labels").join(
        baseline_df, "doc_id"
    )
    flipped_label = when(col("held_out"), 1 - col("quality")).otherwise(col("quality"))
    labels_df.select("doc_id", flipped_label.alias("quality")).write.parquet(
        f"{tmp_path}/labels.parquet"
    )
    (tmp_path / "documents.parquet").symlink_to(f"{sample_dir}/documents.parquet")
    assert_same_rows(queries.quality_scores(spark, str(tmp_path)), baseline_df)


def test_scores_edge_case_rows_and_drops_spam(spark, dice):
    train_rows = [
        (i, random_prose(dice) if i % 2 else "buy now!! " * (20 + i)) for i in range(80)
    ]
    labels_df = make_df(
        spark, [(i, i % 2) for i in range(80)] + [(None, 1), (3, None)], LABELS_SCHEMA
    )
    model = fit_quality_model(
        make_documents_df(spark, train_rows, "quality"), labels_df
    )
    prose_row = (None, random_prose(dice))
    edge_cases = [
        (1, None),
        (2, ""),
        (3, random_prose(dice, 30_000)),
        (4, "buy now!! " * 99_000),
        prose_row,
        prose_row,
    ]
    docs_df = make_documents_df(spark, edge_cases, "score", "predicted")
    scored_df = score_quality(docs_df, model)
    scores = dict(scored_df.select("doc_id", "score").collect())
    assert (
        scored_df.count() == 6
        and 0 < scores[1] == scores[2] < 1
        and scores[4] < 0.5 < scores[3]
    )
    filtered_df = drop_low_quality(docs_df.where("text != ''"), model)
    assert column(filtered_df, "score") == ["mine"] * 3


def test_keeps_all_documents_without_training_labels(spark):
    docs_df = make_documents_df(spark, [(1, "a")])
    empty_df = make_documents_df(spark, [])
    model = fit_quality_model(empty_df, make_df(spark, [], LABELS_SCHEMA))
    assert column(score_quality(docs_df, model), "score") == [0.5]
    assert (
        drop_low_quality(docs_df, model).count() == 1
        and score_quality(empty_df, model).isEmpty()
    )
    assert "Exchange" not in get_physical_plan(
        score_quality(make_df(spark, [("a",)], "text string"), model)
    )


def test_training_sample_is_bounded_and_skips_invalid_labels(spark):
    docs_df = make_documents_df(spark, [(doc_id, "a") for doc_id in (1, 1, 2, 3, 4, 5)])
    labels_df = make_df(
        spark,
        [(1, 1), (1, 1), (2, 0), (2, 1), (3, None), (4, 0), (9, 1)],
        LABELS_SCHEMA,
    )
    assert column(
        sample_labelled_texts(docs_df, labels_df, ["quality"], 10), "doc_id"
    ) == [1, 4]
    assert sample_labelled_texts(docs_df, labels_df, ["quality"], 1).count() == 1
