import re
from fractions import Fraction
from itertools import combinations

import numpy as np

from flagfall.llm import queries
from flagfall.llm.components import EDGE_SCHEMA, connected_components
from flagfall.llm.lsh_forest import MAX_LEAF_ROWS, find_neighbour_pairs
from flagfall.llm.near_dedup import drop_near_duplicates, find_near_duplicate_groups
from flagfall.llm.set_links import find_verified_edges
from tests.llm.corpus import make_documents_df, make_df, random_words
from tests.support import assert_same_rows, column, setting, to_tuples


def brute_force_clusters(shingle_sets: dict[int, set]) -> dict[int, int]:
    """Map each ID to the smallest ID in its component, linking all pairs with Jaccard similarity >= 0.8."""
    clusters = {doc_id: doc_id for doc_id in shingle_sets}
    for (left_id, left_set), (right_id, right_set) in combinations(
        shingle_sets.items(), 2
    ):
        overlap = len(left_set & right_set)
        if overlap and 100 * overlap >= 80 * (len(left_set) + len(right_set) - overlap):
            low, high = sorted([clusters[left_id], clusters[right_id]])
            clusters = {
                doc_id: low if label == high else label
                for doc_id, label in clusters.items()
            }
    return clusters


def brute_force_near_dedup(rows: list[tuple], shingle_words: int) -> list[tuple]:
    shingle_sets = {}
    for doc_id, text in rows:
        words = re.findall(rb"\S+", (text or "").encode().lower())
        starts = range(max(len(words) - shingle_words + 1, bool(words)))
        shingle_sets[doc_id] = {b" ".join(words[i : i + shingle_words]) for i in starts}
    return [
        (i, len(shingle_sets[i]), label, i == label)
        for i, label in brute_force_clusters(shingle_sets).items()
    ]


def test_query_matches_brute_force(spark, sample_dir):
    rows = to_tuples(
        queries.read_table(spark, sample_dir, "documents")["doc_id", "text"]
    )
    assert_same_rows(
        queries.near_duplicates(spark, sample_dir), brute_force_near_dedup(rows, 4)
    )


def test_dense_clusters_chains_and_edge_cases_match_brute_force(spark, dice):
    base = random_words(dice, 120)
    chain_words = random_words(dice, 700)
    long_doc = random_words(dice, 150_000)
    cluster = [
        [f"new{i}" if dice.random() < 0.025 else word for word in base]
        for i in range(300)
    ]
    chain = [chain_words[i : i + 93] for i in range(0, 600, 10)]
    texts = list(
        map(" ".join, [*cluster, *chain, *[base] * 200, long_doc, long_doc[9000:]])
    )
    texts += [None, None, "", " \n", "Hi there", "hi\tTHERE ", "hi", "É", "é"]
    rows = list(zip(dice.sample(range(-999, 999), len(texts)), texts))
    docs_df = make_documents_df(spark, rows, "kept", "component")
    groups_df = find_near_duplicate_groups(
        docs_df, shingle_words=4, block_shingles=40_000
    )
    assert_same_rows(groups_df, brute_force_near_dedup(rows, 4))


def test_finds_near_duplicates_among_many_longer_texts_sharing_a_passage(spark):
    def make_text(prefix: str, num_unique_words: int) -> str:
        passage = [f"shared{i}" for i in range(95)]
        return " ".join(passage + [f"{prefix}x{i}" for i in range(num_unique_words)])

    # The first and last texts share 91 of 111 distinct shingles (Jaccard similarity 0.82).
    texts = [
        make_text("mine0", 10),
        *[make_text(f"w{i}", 100) for i in range(20_000)],
        make_text("mine1", 10),
    ]
    groups_df = find_near_duplicate_groups(make_documents_df(spark, enumerate(texts)))
    assert_same_rows(groups_df.where("NOT kept"), [(20_001, 101, 0, False)])


def test_finds_all_edges_across_blocks(spark, dice):
    shingle_sets = {
        doc_id: set(dice.sample(range(16), dice.randint(7, 10)))
        for doc_id in range(200)
    }
    rows = [(0, doc_id, sorted(shingles)) for doc_id, shingles in shingle_sets.items()]
    members_df = make_df(spark, rows, "family long, doc_id long, shingles array<long>")
    components = dict(
        to_tuples(
            connected_components(
                find_verified_edges(members_df, Fraction(4, 5), 50_000)
            )
        )
    )
    assert {
        doc_id: components.get(doc_id, doc_id) for doc_id in shingle_sets
    } == brute_force_clusters(shingle_sets)


def test_keeps_one_row_per_group_with_single_row_partitions(spark, dice):
    text = " ".join(random_words(dice, 60))
    expected = [(1, text), (3, None), (None, text), (None, text)]
    docs_df = make_documents_df(
        spark, [*expected, (1, text), (2, f"{text} more")], "kept", "doc"
    )
    with (
        setting(spark, "spark.sql.adaptive.coalescePartitions.enabled", "false"),
        setting(spark, "spark.sql.shuffle.partitions", "32"),
    ):
        assert_same_rows(
            drop_near_duplicates(docs_df), [(*row, "mine", "mine") for row in expected]
        )


def test_empty_input_returns_no_rows(spark):
    assert find_near_duplicate_groups(make_documents_df(spark, [])).count() == 0


def test_lsh_depth_increases_only_in_dense_regions():
    sparse = [(0, i, 0) for i in range(3)]
    dense = [(1, i // 3, i) for i in range(3 * MAX_LEAF_ROWS)]
    pairs = set(zip(*find_neighbour_pairs(np.array(sparse + dense), least_depth=1)))
    leaf_pairs = {(i, i + 2) for i in range(0, len(sparse + dense), 3)}
    assert pairs == leaf_pairs | {
        (i, i + 1) for i in range(len(sparse + dense) - 1) if i != 2
    }


def test_long_chain_and_star_graph_each_form_one_component(spark, dice):
    chain = dice.sample(range(300), 300)
    edges = [
        *zip(chain, chain[1:]),
        *[(node, 5000) for node in range(1000, 3000)],
        (7, 7),
    ]
    components_df = connected_components(make_df(spark, edges, EDGE_SCHEMA))
    assert column(components_df, "component") == [0] * 300 + [1000] * 2001
