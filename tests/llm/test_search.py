import math
from itertools import zip_longest

import numpy as np
import pytest

from flagfall.llm import queries
from flagfall.llm.search import ColumnarVectors, quantize, search_top_k
from tests.llm.corpus import make_df
from tests.support import (
    assert_same_rows,
    assert_same_table,
    run_named_statement,
    to_tuples,
)

VECTORS_SCHEMA = "vec_id long, vector array<long>, score string"


def brute_force_top_k(
    query_rows: list[tuple], candidate_rows: list[tuple], k: int
) -> list[tuple]:
    results = []
    for query_id, query in {(vec_id, tuple(vector)) for vec_id, vector in query_rows}:
        scores = [
            (-sum(a * b for a, b in zip_longest(query, vector, fillvalue=0)), vec_id)
            for vec_id, vector in candidate_rows
            if vec_id != query_id
        ]
        top_k = enumerate(sorted(scores)[:k], start=1)
        results += [(query_id, rank, vec_id, -score) for rank, (score, vec_id) in top_k]
    return results


def test_query_matches_reference_sql(spark, sample_dir):
    expected = run_named_statement(sample_dir, "nearest_embeddings")
    assert_same_table(queries.nearest_embeddings(spark, sample_dir), expected)


def test_multiple_blocks_with_ties_duplicates_and_edge_cases_match_brute_force(
    spark, dice
):
    candidate_rows = [
        (vec_id, [dice.randint(-2, 2) for _ in range(40)]) for vec_id in range(300)
    ]
    candidate_rows += [(vec_id, candidate_rows[0][1]) for vec_id in range(300, 450)] + [
        candidate_rows[20]
    ] * 9
    candidate_rows += [(500, []), (510, [3]), (520, [0] * 40), (-10, [1] * 50)]
    invalid_rows = [(None, [9] * 40), (600, None), (610, [9, None])]
    query_rows = [row for row in candidate_rows if row[0] % 10 == 0]
    input_dfs = [
        make_df(spark, rows + invalid_rows, VECTORS_SCHEMA)
        for rows in (query_rows, candidate_rows)
    ]
    result_df = search_top_k(*input_dfs, k=5, block_queries=16, block_candidates=100)
    assert_same_rows(result_df, brute_force_top_k(query_rows, candidate_rows, 5))


def test_scores_stay_exact_beyond_double_precision(spark):
    rows = [(1, [2**30, 1]), (2, [2**30, 2]), (3, [2**30, 3]), (4, [1, 1])]
    vectors_df = make_df(spark, rows, VECTORS_SCHEMA)
    assert_same_rows(
        search_top_k(vectors_df, vectors_df, 1), brute_force_top_k(rows, rows, 1)
    )
    overflow_df = make_df(spark, [(1, [2**62]), (2, [2**62])], VECTORS_SCHEMA)
    assert {
        row.score for row in search_top_k(overflow_df, overflow_df, 3).collect()
    } == {2**63 - 1}


def test_empty_queries_or_candidates_return_no_rows(spark):
    vectors_df = make_df(spark, [(1, [1])], VECTORS_SCHEMA)
    empty_df = make_df(spark, [], VECTORS_SCHEMA)
    assert (
        search_top_k(vectors_df, empty_df, 3).count()
        == search_top_k(empty_df, vectors_df, 3).count()
        == 0
    )


def test_score_bounds_prune_most_candidates_but_keep_top_k():
    vectors = np.rint(
        np.random.default_rng(0).normal(0, 300 * 0.9 ** np.arange(64), (2000, 64))
    )
    indices, scores = ColumnarVectors(vectors).contenders(vectors[0], 10)
    exact_scores = vectors @ vectors[0]
    assert len(indices) < 50 and set(np.argsort(-exact_scores)[:10]) <= set(indices)
    assert scores.tolist() == exact_scores[indices].tolist()


def test_float_vectors_require_quantization(spark):
    rows = [(1, [-0.01, 0.5, math.nan, -math.inf, None])]
    vectors_df = make_df(spark, rows, "vec_id long, vector array<float>")
    assert to_tuples(vectors_df.select(quantize("vector", 64))) == [
        ([-1, 32, None, None, None],)
    ]
    with pytest.raises(TypeError):
        search_top_k(vectors_df, vectors_df, 1)
