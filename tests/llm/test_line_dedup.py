import re
from collections import defaultdict

import pytest
from pyspark.sql.functions import lit, struct

from flagfall.llm import line_dedup, long_lines, segments
from flagfall.llm.frames import settled
from flagfall.llm.line_dedup import dedup_lines, drop_duplicate_lines
from tests.llm.corpus import make_documents_df, make_df, random_words
from tests.support import assert_same_rows


def edit_distance(left: list[str], right: list[str]) -> int:
    row = list(range(len(right) + 1))
    for left_word in left:
        prev_row, row = row, [row[0] + 1]
        for i, right_word in enumerate(right):
            row.append(
                min(
                    row[-1] + 1,
                    prev_row[i + 1] + 1,
                    prev_row[i] + (left_word != right_word),
                )
            )
    return row[-1]


def brute_force_line_dedup(
    rows: list[tuple], min_words: int, words_per_edit: int = 10
) -> list[tuple]:
    def is_duplicate(words: list[str], other: list[str]) -> bool:
        min_length = min(len(words), len(other))
        max_edits = (
            max(min_length // words_per_edit, 1) if min_length >= min_words else 0
        )
        return (
            abs(len(words) - len(other)) <= max_edits
            and edit_distance(words, other) <= max_edits
        )

    seen, result = [], []
    for doc_id, text in sorted(rows):
        kept_lines, removed_indices = [], []
        for line_index, line in enumerate(text.split("\n")):
            words = re.findall(r"\S+", line)
            if words and any(is_duplicate(words, other) for other in seen):
                removed_indices.append(line_index)
            else:
                kept_lines.append(line)
            seen.append(words)
        result.append((doc_id, "\n".join(kept_lines), removed_indices))
    return result


def test_randomly_edited_lines_match_brute_force(spark, dice):
    originals = [dice.choices("abc", k=length) for length in range(20)]

    def make_edited_line() -> str:
        line = list(dice.choice(originals))
        for _ in range(dice.randint(0, 2)):
            pos = dice.randint(0, len(line))
            line[pos : pos + dice.randint(0, 1)] = dice.choices(
                "abcd", k=dice.randint(0, 1)
            )
        return dice.choice([" ", "  ", "\t"]).join(line) + dice.choice(["", "\r"])

    rows = [
        (i, "\n".join(make_edited_line() for _ in range(6)))
        for i in dice.sample(range(-50, 50), 100)
    ]
    assert_same_rows(
        dedup_lines(make_documents_df(spark, rows), min_words=3),
        brute_force_line_dedup(rows, 3),
    )


def test_long_lines_allow_one_edit_per_ten_words(spark, dice):
    originals = [
        random_words(dice, length) for length in (19, 20, 21, 29, 30, 31, 40, 66, 100)
    ]
    originals += [dice.choices("ab", k=length) for length in (22, 35, 50)]

    def make_edited_line() -> str:
        line = list(dice.choice(originals))
        for _ in range(dice.randint(0, len(line) // 10 + 2)):
            pos = dice.randint(0, len(line))
            line[pos : pos + dice.randint(0, 1)] = dice.choices(
                "abc", k=dice.randint(0, 1)
            )
        return " ".join(line)

    rows = [
        (i, "\n".join(make_edited_line() for _ in range(5)))
        for i in dice.sample(range(60), 60)
    ]
    assert_same_rows(
        dedup_lines(make_documents_df(spark, rows)), brute_force_line_dedup(rows, 6)
    )


def test_hot_bucket_is_deduplicated_without_materializing_a_row_per_word(
    spark, dice, monkeypatch
):
    original, row_counts = random_words(dice, 40), []

    def make_edited_line() -> str:
        edit_positions = dice.sample(range(40), dice.randint(2, 3))
        return " ".join(
            f"{word}x" if i in edit_positions else word
            for i, word in enumerate(original)
        )

    def materialize_and_count(df, purpose):
        materialized_df = settled(df, purpose)
        row_counts.append(materialized_df.count())
        return materialized_df

    monkeypatch.setattr(long_lines, "settled", materialize_and_count)
    rows = [(i, make_edited_line()) for i in range(80)]
    assert_same_rows(
        dedup_lines(make_documents_df(spark, rows)), brute_force_line_dedup(rows, 6)
    )
    assert max(row_counts) < len(rows) * len(original) / 2


def capture_row_counts(monkeypatch, module, func_name: str) -> list[int]:
    """Patch ``func_name`` in ``module`` and return a list that records the row count of each result."""
    counts, original = [], getattr(module, func_name)

    def wrapper(*args):
        df = original(*args)
        counts.append(df.count())
        return df

    monkeypatch.setattr(module, func_name, wrapper)
    return counts


def test_near_duplicates_in_hot_bucket_generate_few_candidate_pairs(
    spark, dice, monkeypatch
):
    original = random_words(dice, 40)

    def make_edited_line(line_id: int) -> str:
        edit_positions = [] if line_id == 1 else dice.sample(range(2, 38, 2), 4)
        return " ".join(
            f"{line_id}" if i in edit_positions else word
            for i, word in enumerate(original)
        )

    # Every line is within the edit threshold of the second line, but few other pairs match.
    rows = [(i, make_edited_line(i)) for i in range(1500)]
    pair_counts = capture_row_counts(monkeypatch, long_lines, "_meetings")
    assert_same_rows(drop_duplicate_lines(make_documents_df(spark, rows)), rows[:1])
    assert 0 < sum(pair_counts) < 5 * len(rows)


def test_long_lines_outside_hot_buckets_are_not_exploded_per_word(
    spark, dice, monkeypatch
):
    originals = [random_words(dice, length) for length in range(22, 90)]
    near_duplicates = [["new", *line[:9], *line[10:]] for line in originals]
    rows = list(enumerate(map(" ".join, originals + near_duplicates)))
    signature_counts = capture_row_counts(monkeypatch, long_lines, "_pieces")
    assert_same_rows(
        drop_duplicate_lines(make_documents_df(spark, rows)), rows[: len(originals)]
    )
    assert sum(signature_counts) == 0


def test_shared_passage_generates_few_signatures_and_no_candidate_pairs(
    spark, dice, monkeypatch
):
    passage = random_words(dice, 30)
    lines = [passage + [f"{line_id}-{i}" for i in range(70)] for line_id in range(200)]
    rows = list(enumerate(map(" ".join, lines)))
    signature_counts = capture_row_counts(monkeypatch, long_lines, "_pieces")
    pair_counts = capture_row_counts(monkeypatch, long_lines, "_meetings")
    assert_same_rows(drop_duplicate_lines(make_documents_df(spark, rows)), rows)
    assert 0 < sum(signature_counts) < sum(map(len, lines)) / 5
    assert sum(pair_counts) == 0


def test_position_and_length_filters_prune_lines_sharing_a_phrase(
    spark, dice, monkeypatch
):
    phrase = random_words(dice, 12)
    line_specs = [(0, round(20 * 1.2**step)) for step in range(10)]
    line_specs += [(offset, 400) for offset in (20, 50, 90)]
    lines = [
        [f"{line_id}-{i}" for i in range(size)]
        for line_id, (_, size) in enumerate(line_specs)
    ]
    for line, (offset, _) in zip(lines, line_specs):
        line[offset : offset + len(phrase)] = phrase
    rows = list(enumerate(map(" ".join, [*lines, ["new", *lines[-1]]])))
    candidate_counts = capture_row_counts(monkeypatch, long_lines, "_outlines")
    assert_same_rows(drop_duplicate_lines(make_documents_df(spark, rows)), rows[:-1])
    assert candidate_counts == [2]


def test_edit_distance_bound_is_exact_for_sparse_edits_and_never_underestimates(
    spark, dice
):
    def apply_edits(line: list[str], stride: int, vocabulary: str) -> list[str]:
        line = list(line)
        for pos in reversed(range(1, len(line), stride)):
            line[pos : pos + dice.randint(0, 2)] = dice.choices(
                vocabulary, k=dice.randint(0, 2)
            )
        return line

    distinct_words = [f"w{i}" for i in range(60)]
    repetitive_lines = [dice.choices("ab", k=dice.randint(1, 30)) for _ in range(500)]
    pairs = [(distinct_words, apply_edits(distinct_words, 10, "x")) for _ in range(100)]
    pairs += [(line, apply_edits(line, 4, "abc")) for line in repetitive_lines]
    pairs_df = make_df(spark, pairs, "one array<string>, other array<string>")
    bound_col = long_lines._edit_distance_upper_bound("one", "other", lit(12))
    for left, right, bound in pairs_df.select("*", bound_col).collect():
        distance = edit_distance(left, right)
        assert (
            bound == distance if left == distinct_words else bound >= min(distance, 13)
        )


@pytest.mark.parametrize("words_per_edit", [2, 3, 10])
def test_lines_are_paired_at_maximum_segment_shift(spark, dice, words_per_edit):
    lines = []
    for pair_id, num_edits in enumerate([*range(2, 14)] * 40 + [*range(14, 80)] * 2):
        line = [
            f"{pair_id}-{i}"
            for i in range(num_edits * words_per_edit + dice.randint(0, 1))
        ]
        edited_line = list(line)
        insert_prob = dice.choice([0.5, 1])
        for block in reversed(range(num_edits)):
            i = block * words_per_edit + dice.randrange(words_per_edit)
            edited_line[i : i + (dice.random() > insert_prob)] = [f"{pair_id}+{i}"]
        lines += [line, edited_line]
    rows = [(i, i, " ".join(line)) for i, line in enumerate(lines)]
    lines_df = make_df(
        spark, rows + rows[:1] * 5000, "document long, digest long, line string"
    )
    pairs = segments.find_segment_pairs(
        lines_df, lines_df.limit(0), 0.01, words_per_edit
    ).collect()
    max_edits = {(row.digest, row.other): row.edits for row in pairs}
    for i in range(0, len(lines), 2):
        in_hot_bucket = (i, None) in max_edits and (i + 1, None) in max_edits
        assert in_hot_bucket or max_edits[i, i + 1] == len(lines[i]) // words_per_edit
    assert {digest for digest, other in max_edits if other is None} == {0, 1}


def test_lines_repeating_a_frequent_key_are_assigned_to_its_hot_bucket(spark):
    rows = [(size, size, " ".join(["again"] * size)) for size in range(20, 120)]
    lines_df = make_df(spark, rows, "document long, digest long, line string")
    pairs_df = segments.find_segment_pairs(lines_df, lines_df.limit(0), 0.01, 10)
    assert_same_rows(pairs_df, [(size, None, None) for size in range(20, 120)])


def test_outliers_are_not_compared_with_entire_hot_bucket(spark, dice, monkeypatch):
    original = [f"w{i}" for i in range(40)]

    def replace_words(line_id: int, edit_positions: list[int]) -> list[str]:
        return [
            f"{line_id}-{i}" if i in edit_positions else word
            for i, word in enumerate(original)
        ]

    near_duplicates = [
        replace_words(line_id, dice.sample(range(40), 1)) for line_id in range(300)
    ]
    # Each outlier has five edits, but only the three substitutions introduce unique words.
    outliers = [
        replace_words(line_id, dice.sample(range(0, 36, 3), 3))[:-2]
        for line_id in range(300, 340)
    ]
    rows = list(enumerate(map(" ".join, near_duplicates + outliers)))
    pair_counts = capture_row_counts(monkeypatch, long_lines, "_meetings")
    assert_same_rows(
        dedup_lines(make_documents_df(spark, rows)), brute_force_line_dedup(rows, 6)
    )
    assert 0 < sum(pair_counts) < 4 * len(rows)


@pytest.mark.parametrize("words_per_edit", [2, 3, 10])
def test_near_duplicates_are_paired_regardless_of_frequency_estimates(
    spark, dice, monkeypatch, words_per_edit
):
    lines = []
    for pair_id in range(400):
        vocabulary = [
            f"{pair_id}{'x' * (i % 4)}-{i}" for i in range(dice.choice([1, 2, 5, 200]))
        ]
        line = dice.choices(
            vocabulary, k=dice.randint(2 * words_per_edit, 12 * words_per_edit)
        )
        edited_line = list(line)
        insert_prob = dice.random()
        for block in reversed(range(len(line) // words_per_edit)):
            i = block * words_per_edit + dice.randrange(words_per_edit)
            edited_line[i : i + (dice.random() > insert_prob)] = [
                dice.choice([*vocabulary[:2], f"{pair_id}"])
            ]
        lines += dice.sample([line, edited_line], 2)
    rows = [(i, len(line), " ".join(line)) for i, line in enumerate(lines)]
    lines_df = make_df(spark, rows, "place long, size int, line string")
    fake_frequencies = bytes(
        dice.choices([0, 0, 1, 9], k=len(long_lines.frequency_table(lines_df)))
    )
    monkeypatch.setattr(long_lines, "frequency_table", lambda _: fake_frequencies)
    sketches_df = long_lines._with_parity_sketch(lines_df, lit(True)).select(
        "place", "tally"
    )
    probe_df = settled(
        long_lines._pieces(lines_df, words_per_edit).join(sketches_df, "place"), "asked"
    )
    index_df = probe_df.select(
        "piece", lit(0).alias("level"), struct("*").alias("offer")
    )
    pairs_df = long_lines._meetings(probe_df, index_df, words_per_edit).select(
        "earlier", "place"
    )
    assert_same_rows(pairs_df.distinct(), [(i, i + 1) for i in range(0, len(lines), 2)])


@pytest.mark.parametrize("words_per_edit", [2, 3, 5, 10, 40])
def test_lines_at_maximum_edit_distance_share_a_blocking_key(
    spark, dice, words_per_edit
):
    lines = []
    for num_edits in [*range(2, 14)] * 40 + [*range(14, 80)] * 4:
        line = [f"w{i}" for i in range(num_edits * words_per_edit + dice.randint(0, 1))]
        edited_line = list(line)
        insert_prob = dice.random()
        for block in reversed(range(num_edits)):
            i = block * words_per_edit + dice.randrange(words_per_edit)
            edited_line[i : i + (dice.random() > insert_prob)] = ["new"]
        lines += [line, edited_line]
    rows = [(i, i, " ".join(line)) for i, line in enumerate(lines)]
    lines_df = make_df(spark, rows, "document long, digest long, line string")
    keys = defaultdict(set)
    for row in (
        segments._generate_blocking_keys(lines_df, words_per_edit).toArrow().to_pylist()
    ):
        keys[row["digest"]].add(row["key"])
    assert all(keys[i] & keys[i + 1] for i in range(0, len(lines), 2))


def test_variants_are_generated_only_for_single_edit_candidates(
    spark, dice, monkeypatch
):
    originals = [random_words(dice, length) for length in (19, 21, 60, 200)]
    rows = list(
        enumerate(map(" ".join, originals + [[*line, "new"] for line in originals]))
    )
    variant_counts = capture_row_counts(monkeypatch, line_dedup, "_variants")
    assert_same_rows(
        drop_duplicate_lines(make_documents_df(spark, rows)), rows[: len(originals)]
    )
    assert variant_counts == [(19 + 1) + (20 + 1)]


def test_handles_edge_case_rows(spark, dice):
    long_line = random_words(dice, 100_000)
    edited_line = [*long_line[:70_000], "other", *long_line[70_001:]]
    rows = [
        (None, "menu\nno id"),
        (1, None),
        (2, ""),
        (3, "\n \n\n"),
        (4, "menu\nMenu"),
        (4, "menu\nMenu"),
        (5, " ".join(long_line)),
        (6, " ".join(edited_line) + "\nrest"),
        (7, "menu\n" * 50_000),
        (8, "one\nmenu"),
        (8, "menu\ntwo"),
    ]
    expected = [(None, "no id"), *rows[1:7], (6, "rest"), (8, "one"), (8, "two")]
    conflicting_columns = ("removed_lines", "lines", "doc", "doc_order", "a.b")
    result_df = drop_duplicate_lines(
        make_documents_df(spark, rows, *conflicting_columns)
    )
    assert result_df.columns == ["doc_id", "text", *conflicting_columns]
    assert_same_rows(
        result_df, [(*row, *["mine"] * len(conflicting_columns)) for row in expected]
    )


def test_empty_input_returns_no_rows(spark):
    assert dedup_lines(make_documents_df(spark, [])).count() == 0
