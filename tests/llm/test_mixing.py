import re
from collections import Counter
from fractions import Fraction
from itertools import cycle

import pytest
from pyspark.sql import functions as F

from flagfall.llm.mixing import assign_cyclic_weights, mix_sources, plan_mixture
from tests.llm.corpus import make_df, random_words
from tests.support import assert_same_rows, get_physical_plan, setting

DOCUMENTS_SCHEMA = "doc_id long, text string, source string, size string, start string"
WEIGHTS_SCHEMA = "source string, weight double"


def reference_mixing_targets(sizes: dict, weights: dict) -> dict:
    targets = {}
    while True:
        remaining = sum(sizes.values()) - sum(targets.values())
        uncapped = {
            source: weight
            for source, weight in weights.items()
            if source not in targets
        }
        shares = {
            source: Fraction(remaining * uncapped[source], sum(uncapped.values()))
            for source in uncapped
        }
        capped = {
            source: 3 * sizes[source]
            for source in uncapped
            if shares[source] > 3 * sizes[source]
        }
        if not capped:
            return targets | shares
        targets |= capped


@pytest.fixture
def rows(dice) -> list[tuple]:
    sources = ["hot"] * 300 + ["b"] * 40 + ["", "Z", "é", "￿", "😀"] * 9 + [None] * 20
    base_rows = [
        (i, " \n".join(random_words(dice, i % 40)), source)
        for i, source in enumerate(sources)
    ]
    edge_cases = [(None, "no id", "b"), (900, None, "void"), (901, "a " * 9000, "hot")]
    return base_rows + [base_rows[5]] * 3 + edge_cases


def test_each_source_meets_its_weighted_target(spark, rows):
    sizes = Counter()
    for _, text, source in rows:
        sizes[source] += len((text or "").split())
    weights = dict(zip([*sorted(sizes.keys() - {None}), None], cycle([5, 2, 1])))
    docs_df = make_df(spark, rows, DOCUMENTS_SCHEMA)
    weights_df = assign_cyclic_weights(docs_df, [5, 2, 1])
    assert_same_rows(weights_df, weights.items())

    plan = plan_mixture(docs_df, weights_df).collect()
    assert len(plan) == len(rows) and all(
        0 <= row.taken <= 3 * row.size for row in plan
    )
    for source, target in reference_mixing_targets(sizes, weights).items():
        source_rows = [row for row in plan if row.source == source]
        assert {row.source_size for row in source_rows} == {sizes[source]}
        assert [row.target for row in source_rows] == pytest.approx(
            [float(target)] * len(source_rows)
        )
        assert abs(sum(row.taken for row in source_rows) - target) <= 0.5
        assert sum(row.taken % max(row.size, 1) > 0 for row in source_rows) <= 1
    with setting(spark, "spark.sql.shuffle.partitions", "3"):
        assert_same_rows(plan_mixture(docs_df.repartition(5), weights_df), plan)


def test_mixture_matches_planned_word_counts_and_truncates_long_texts(spark, rows):
    docs_df = make_df(
        spark, [*rows, (950, "long text " * 200_000, "long")], DOCUMENTS_SCHEMA
    )
    weight_rows = [
        ("hot", 1.0),
        ("hot", 0.5),
        ("long", 19.0),
        ("b", None),
        ("Z", -1.0),
        ("gone", 9.0),
    ]
    weights_df = make_df(spark, weight_rows, WEIGHTS_SCHEMA)
    plan_df = plan_mixture(docs_df, weights_df, share=0.9).where("taken > 0")
    planned_counts = dict(plan_df.groupBy("source").agg(F.sum("taken")).collect())
    actual_counts = Counter()
    for row in mix_sources(docs_df, weights_df, share=0.9).collect():
        actual_counts[row.source] += len(row.text.split())
        assert row.size is None and 1 <= row.epoch <= 2
    assert actual_counts == planned_counts and planned_counts.keys() == {"hot", "long"}
    assert planned_counts["long"] == pytest.approx(19 * planned_counts["hot"], abs=10)


def test_text_is_not_shuffled_unless_sources_exceed_broadcast_threshold(spark, rows):
    docs_df = make_df(spark, dict.fromkeys(rows), DOCUMENTS_SCHEMA)
    weights_df = assign_cyclic_weights(docs_df, [5, 2, 1])
    mixture_df = mix_sources(docs_df, weights_df)
    assert "partitioning" not in get_physical_plan(mixture_df)
    with setting(spark, "spark.sql.autoBroadcastJoinThreshold", "-1"):
        assert_same_rows(mix_sources(docs_df, weights_df), mixture_df)


def test_budget_cutoff_within_duplicate_rows_is_applied_per_partition(spark):
    rows = [(None, "one two three", "a")] * 1000 + [(7, "four five", "b")] * 1000
    docs_df = make_df(spark, rows, DOCUMENTS_SCHEMA).repartition(5)
    plan_df = plan_mixture(
        docs_df, make_df(spark, [("a", 1399.0), ("b", 3601.0)], WEIGHTS_SCHEMA)
    )
    expected = [("a", 3, 466), ("a", 1, 1), ("a", 0, 533)]
    expected += [("b", 4, 800), ("b", 3, 1), ("b", 2, 199)]
    assert_same_rows(plan_df.groupBy("source", "taken").count(), expected)
    assert re.search(
        r"hashpartitioning\(source_key#\d+, part#", get_physical_plan(plan_df)
    )


def test_empty_input_returns_no_rows(spark):
    docs_df = make_df(spark, [], DOCUMENTS_SCHEMA)
    assert mix_sources(docs_df, assign_cyclic_weights(docs_df, [1])).count() == 0
