"""Tests for PII detection. All names, numbers, addresses and keys in this file are synthetic."""

import hashlib
import re

import numpy as np
from pyspark.sql.functions import col, size

from flagfall.llm import queries
from flagfall.llm.pii import detect_pii, redact_spans
from flagfall.llm.weak_supervision import estimate_labeler_accuracies
from tests.llm.corpus import make_documents_df, random_prose, random_words
from tests.support import assert_same_rows


def passes_luhn(digits: str) -> bool:
    weighted_digits = [int(digit) << i % 2 for i, digit in enumerate(reversed(digits))]
    return sum(sum(divmod(value, 10)) for value in weighted_digits) % 10 == 0


REFERENCE_RULES = {
    "email": (
        r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
        lambda value, digits: True,
    ),
    "ip": (
        r"[0-9]+(\.[0-9]+){3}",
        lambda value, digits: max(map(int, value.split("."))) <= 255,
    ),
    "card": (
        r"[0-9]([ -]?[0-9])+",
        lambda value, digits: 12 <= len(digits) <= 19 and passes_luhn(digits),
    ),
    "phone": (r"\+[0-9][ ().0-9-]+[0-9]", lambda value, digits: 9 <= len(digits) <= 15),
}


def reference_digest(text: str | None) -> tuple:
    spans = sorted(
        (match.start(), rule_index, match.end(), pii_type)
        for rule_index, (pii_type, (pattern, is_valid)) in enumerate(
            REFERENCE_RULES.items()
        )
        for match in re.finditer(pattern, text or "")
        if is_valid(match[0], re.sub("[^0-9]", "", match[0]))
    )
    serialized = ",".join(
        f"{pii_type}:{start}:{end}" for start, _, end, pii_type in spans
    )
    return (
        *map(serialized.count, REFERENCE_RULES),
        hashlib.sha256(serialized.encode()).hexdigest(),
    )


def test_rule_based_pii_types_match_reference_regexes_on_fuzzed_text(
    spark, dice, tmp_path
):
    fragments = [
        "a@b.cd",
        "10.0.0.255",
        "4111 1111-1111 1111",
        "+1 (555) 010-2030",
        "256",
        "007",
        "😀",
    ]
    fragments += [*"@.-+_%( \n1aé", " ", " ", "00000000000"]
    rows = [(i, "".join(dice.choices(fragments, k=i % 25))) for i in range(1500)]
    rows += [rows[24], rows[24], (24, "x@y.z")]
    rows += [(None, "1.2.3.4"), (None, "a@b.c_d@e.f"), (-1, None)]
    make_documents_df(spark, rows, "spans", "kind", "start").write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    result_df = queries.personal_data(spark, str(tmp_path)).drop("spans")
    assert_same_rows(
        result_df, [(doc_id, *reference_digest(text)) for doc_id, text in rows]
    )


def test_classifier_detects_contextual_pii_without_false_positives(spark, dice):
    cases = {
        "Ask John Smith or Dr. Zork Blap.": "Ask [NAME] or Dr. [NAME].",
        "Please call me on 555-0134, or (212) 555-0188.": (
            "Please call me on 555-0134, or [LOCAL_PHONE]."
        ),
        "phone: 555-0134": "phone: [LOCAL_PHONE]",
        "SSN 123-45-6789, born on 1980-02-03": "SSN [NATIONAL_ID], born on [BIRTH_DATE]",
        "They live in 12 Maple Street now": "They live in [ADDRESS] now",
        'token = "0a1b2c3d4e5f60718293a4b5"': 'token = "[SECRET]"',
        "tel +1 (212) 555-0188 or 😀 jo@example.com": "tel [PHONE] or 😀 [EMAIL]",
        "1.2.3.4@example.com!": "[EMAIL]!",
    }
    non_pii_texts = [
        "commit 0a1b2c3d4e5f60718293a4b5",
        "Released 2020-01-02, order 000-12-3456",
        "",
    ]
    non_pii_texts += [
        f"{random_prose(dice)} {' '.join(random_words(dice, 6)).title()}"
        for _ in range(300)
    ]
    cases |= {text: text for text in non_pii_texts}
    result_df = detect_pii(make_documents_df(spark, enumerate(cases)))
    assert_same_rows(
        result_df.select("text", redact_spans(col("text"), col("spans"))), cases.items()
    )


def test_handles_long_character_runs_and_many_spans(spark):
    rows = [
        (1, "7" * 300_000),
        (2, "a" * 300_000 + " @ x@y.z"),
        (3, "1.2.3.4, " * 30_000),
    ]
    rows += [(4, "x@y" + ".z" * 100_000), (5, "+1" + " " * 300_000)]
    span_counts_df = detect_pii(make_documents_df(spark, rows)).select(
        "doc_id", size("spans")
    )
    assert_same_rows(span_counts_df, [(1, 0), (2, 1), (3, 30_000), (4, 1), (5, 0)])


def test_empty_input_returns_no_rows(spark):
    assert detect_pii(make_documents_df(spark, [])).count() == 0


def test_expectation_maximization_recovers_labeler_accuracies():
    rng = np.random.default_rng(0)
    accuracies = np.array([0.95, 0.85, 0.7, 0.55])
    is_correct, has_vote = rng.random((2, 40_000, 4)) < [[accuracies], [[0.7] * 4]]
    votes = rng.choice([-1, 1], (40_000, 1)) * np.where(is_correct, 1, -1) * has_vote
    estimates = estimate_labeler_accuracies(
        *np.unique(votes, axis=0, return_counts=True)
    )
    assert np.allclose(estimates, accuracies, atol=0.02)
