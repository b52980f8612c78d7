import math
from collections import Counter
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pytest

from flagfall.llm import queries
from flagfall.llm.arrays import hash_ngrams, plain_words
from flagfall.llm.bm25 import Bm25Index
from flagfall.llm.decontamination import (
    split_question_answer,
    drop_contaminated,
    find_leaks,
)
from tests.llm.corpus import make_documents_df, random_prose, make_df, random_words
from tests.support import assert_same_rows, column, to_tuples

ITEMS_SCHEMA = "item_id long, question string, answer string"


def hash_words(texts: list[list[str]]):
    return plain_words(pa.array(map(" ".join, texts))).hashes()


def test_block_max_wand_matches_exhaustive_scoring(dice):
    vocabulary = [f"w{i}" for i in range(60)]
    weights = [1 / (i + 1) for i in range(60)]
    items = [
        dice.choices(vocabulary, weights, k=dice.randint(8, 30)) for _ in range(700)
    ]
    passages = [
        dice.choices(vocabulary, weights, k=dice.randint(0, 25)) for _ in range(150)
    ]
    passages += [item[-8:] for item in items[:30]]
    index = Bm25Index(hash_words(items), np.full(len(items), 8))
    item_term_freqs = [Counter(pairwise(item)) for item in items]
    doc_freqs = Counter(term for term_freqs in item_term_freqs for term in term_freqs)
    mean_length = np.mean([term_freqs.total() for term_freqs in item_term_freqs])

    def score_bm25(terms: set, term_freqs: Counter) -> float:
        length_norm = 1.2 * (0.25 + 0.75 * term_freqs.total() / mean_length)
        return sum(
            math.log((len(items) + 1) / (doc_freqs[term] + 0.5))
            * 2.2
            / (1 + length_norm / term_freqs[term])
            for term in terms & term_freqs.keys()
        )

    query_terms = index.terms.known(hash_ngrams(hash_words(passages), 2))
    candidates = set(index.promising(query_terms))
    assert len(candidates) < len(passages)
    for i, passage in enumerate(passages):
        scores = enumerate(
            score_bm25(set(pairwise(passage)), term_freqs)
            for term_freqs in item_term_freqs
        )
        expected = {
            item: score
            for item, score in scores
            if score > index.thresholds[item] - 1e-9
        }
        assert dict(index.search(query_terms[i])) == pytest.approx(expected)
        assert (i in candidates or not expected) and (i < 150 or i - 150 in expected)


def test_finds_short_leak_at_every_offset_with_multiple_indexes(spark, dice):
    items = [
        (i, " ".join(random_words(dice, 20)), " ".join(random_words(dice, 10)))
        for i in range(60)
    ]
    rows = [
        (
            sign * (i + 1),
            " ".join(["x"] * i + question.split()[3 : 3 + overlap_length] + ["x"] * 40),
        )
        for i, question, _ in items
        for sign, overlap_length in [(1, 8), (-1, 7)]
    ]
    result_df = find_leaks(
        make_documents_df(spark, rows),
        make_df(spark, items, ITEMS_SCHEMA),
        max_index_bytes=4000,
    )
    leaks_df = result_df.selectExpr("doc_id", "inline(leaks)").drop("bm25")
    assert_same_rows(leaks_df, [(i + 1, i, 0.4, 0.0) for i in range(60)])


def test_scores_and_leaks_are_independent_of_index_count(spark, dice):
    prefix = random_words(dice, 4)
    questions = [prefix + random_words(dice, length) for length in [1] * 11 + [30]]
    items = [
        (i, " ".join(words), " ".join(random_words(dice, 40)))
        for i, words in enumerate(questions)
    ]
    docs_df = make_documents_df(
        spark, [(i, f"{question} {answer}") for i, question, answer in items]
    )
    items = make_df(spark, [*items, (99, "too short", None)], ITEMS_SCHEMA)
    single_index_leaks, multi_index_leaks = (
        sorted(to_tuples(result_df.selectExpr("doc_id", "inline(leaks)")))
        for result_df in (
            find_leaks(docs_df, items),
            find_leaks(docs_df, items, max_index_bytes=1200),
        )
    )
    assert len(single_index_leaks) == len(questions)
    assert multi_index_leaks == single_index_leaks


def test_handles_edge_case_documents_and_items(spark, dice):
    question = " ".join(random_words(dice, 30))
    answer = " ".join(random_words(dice, 10))
    items = [(1, question, answer)] * 2 + [
        (2, None, None),
        (3, "too short", ""),
        (None, "", ""),
    ]
    items = make_df(
        spark, [*items, (4, "Who made up this question?", "Nobody")], ITEMS_SCHEMA
    )
    reformatted = question.title().replace("Ss", "ß").replace(" ", ",\n")
    contaminated_rows = [
        (1, f"{random_prose(dice, 30_000)} {question} {answer}"),
        (None, reformatted),
        (None, reformatted),
        (2, f"So: {answer}"),
        (3, "who made up this question"),
    ]
    clean_rows = [(2, "too short"), (4, None), (5, ""), (6, random_prose(dice, 30_000))]
    docs_df = make_documents_df(
        spark, contaminated_rows + clean_rows, "leaks", "contaminated"
    )
    leaks_df = (
        find_leaks(docs_df, items).selectExpr("doc_id", "inline(leaks)").drop("bm25")
    )
    expected = [
        (1, 1, 1.0, 1.0),
        *[(None, 1, 1.0, 0.0)] * 2,
        (2, 1, 0.0, 1.0),
        (3, 4, 1.0, 0.0),
    ]
    assert_same_rows(leaks_df, expected)
    assert_same_rows(
        drop_contaminated(docs_df, items),
        [(*row, "mine", "mine") for row in clean_rows],
    )


def test_empty_inputs_produce_no_leaks(spark):
    docs_df = make_documents_df(spark, [(1, "a b c d e")])
    items_df = make_df(spark, [(1, "a b c d e")], ITEMS_SCHEMA)
    assert column(find_leaks(docs_df, items_df.limit(0)), "contaminated") == [False]
    assert drop_contaminated(docs_df.limit(0), items_df).count() == 0


def test_split_question_answer_uses_last_sentence_as_answer(spark):
    texts = [(1, "A. B?\nC d. "), (2, "A b."), (3, None)]
    items_df = split_question_answer(make_df(spark, texts, "item_id long, text string"))
    assert_same_rows(
        items_df, [(1, "A. B?\n", "C d. "), (2, "A b.", ""), (3, None, None)]
    )


def test_benchmark_leaks_flags_documents_containing_an_item(spark, sample_dir):
    def normalize(text: str) -> str:
        return "".join(filter(str.isalnum, text.lower()))

    items = list(
        map(
            normalize,
            column(queries.read_table(spark, sample_dir, "benchmark"), "text"),
        )
    )
    texts = to_tuples(
        queries.read_table(spark, sample_dir, "documents")["doc_id", "text"]
    )
    expected = [
        (doc_id, any(map(normalize(text).__contains__, items)))
        for doc_id, text in texts
    ]
    assert any(is_contaminated for _, is_contaminated in expected)
    assert_same_rows(
        queries.benchmark_leaks(spark, sample_dir)["doc_id", "contaminated"], expected
    )
