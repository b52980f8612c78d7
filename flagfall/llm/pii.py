"""Detect personally identifiable information (PII) with weak supervision, and redact it.

Regexes generate candidate spans, and four labelers vote on each: a format check, a gazetteer,
preceding cue words and negative context. Spark counts each combination of votes and shape features
across the corpus. Expectation-maximisation estimates each labeler's accuracy from those counts, and
the resulting soft labels train a logistic span classifier for each PII kind.

All text and span processing, including scoring, uses built-in Spark functions.
"""

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    arrays_zip,
    coalesce,
    col,
    collect_list,
    concat,
    exp,
    format_string,
    get,
    greatest,
    left,
    length,
    lit,
    posexplode,
    regexp_extract_all,
    right,
    size,
    sort_array,
    split,
    struct,
    substr,
    substring,
    transform,
    when,
    zeroifnull,
)

from flagfall.llm import weak_supervision
from flagfall.llm.frames import (
    DOCUMENT_KEY,
    document_key,
    settled,
    unpack_doc,
    join_results,
)
from flagfall.llm.pii_kinds import PII_KINDS, PiiKind

LABELERS = ("form", "gazetteer", "cue", "doubt")
_SHAPE_FEATURES = ("is_long", "is_quoted", "is_assigned", "starts_sentence")
_FEATURES = (*LABELERS, *_SHAPE_FEATURES)

_CONTEXT_CHARS = 32

_SPANS_TYPE = "array<struct<start: long, end: long, kind: string, score: double>>"


@dataclass(frozen=True)
class SpanModel:
    """Estimated labeler accuracies, and the classifier intercept and weights for each PII kind."""

    reliabilities: dict[str, float]
    classifiers: dict[str, list[float]]

    def score(self) -> Column:
        """Return the probability that a candidate span is PII."""

        def logit(kind: PiiKind) -> Column:
            intercept, *weights = self.classifiers[kind.name]
            return intercept + sum(
                weight * col(name) for weight, name in zip(weights, _FEATURES)
            )

        return 1 / (1 + exp(-_lookup_by_kind(logit)))


def _lookup_by_kind(build_expr: Callable[[PiiKind], Column | None]) -> Column:
    """Select the result of ``build_expr`` for each candidate's kind, or null if it is ``None``."""
    exprs = [(kind_id, build_expr(kind)) for kind_id, kind in enumerate(PII_KINDS)]
    cases = [
        when(col("kind") == kind_id, expr)
        for kind_id, expr in exprs
        if expr is not None
    ]
    return coalesce(*cases)


def _extract_matches(docs: DataFrame) -> DataFrame:
    """Extract each kind's matches in order, with ``before`` and ``after`` text up to adjacent matches."""
    text = col("text")
    matches = {
        kind.name: when(
            text.rlike(kind.needs), regexp_extract_all(text, lit(kind.pattern), 0)
        )
        for kind in PII_KINDS
    }
    gaps = {
        f"{kind.name}_gaps": when(size(kind.name) > 0, split(text, kind.pattern))
        for kind in PII_KINDS
    }
    zipped = [
        arrays_zip(
            col(gap_col).alias("before"),
            col(match_col).alias("value"),
            F.slice(gap_col, 2, size(match_col)).alias("after"),
        )
        for match_col, gap_col in zip(matches, gaps)
    ]
    return (
        docs.select(*document_key(docs), text)
        .withColumns(matches)
        .withColumns(gaps)
        .select(*DOCUMENT_KEY, posexplode(array(*zipped)).alias("kind", "matches"))
        .select(*DOCUMENT_KEY, "kind", posexplode("matches").alias("turn", "match"))
        .select(*DOCUMENT_KEY, "kind", "turn", "match.*")
        .dropna(subset="value")
    )


def _build_feature_columns() -> dict[str, Column]:
    value = col("value")
    before = col("before")
    after = col("after")

    def is_preceded_by(words: str | None) -> Column | None:
        """Check whether one of ``words`` precedes the span, with at most one short word between."""
        return words and before.rlike(
            rf"(?iu)(?<!\p{{L}})(?:{words})\W+(?:[a-z]{{1,6}}\W+)?\z"
        )

    is_valid_format = _lookup_by_kind(lambda kind: kind.form and kind.form(value))
    is_partial_token = before.rlike(r"\w\z") | after.rlike(r"\A\w")
    return {
        "form": when(is_valid_format, 1).when(~is_valid_format, -1),
        "gazetteer": _lookup_by_kind(
            lambda kind: kind.listed and value.rlike(kind.listed)
        ),
        "cue": _lookup_by_kind(lambda kind: is_preceded_by(kind.cues)),
        "doubt": when(
            is_partial_token
            | _lookup_by_kind(lambda kind: is_preceded_by(kind.doubts)),
            -1,
        ),
        "is_long": length(value) >= 16,
        "is_quoted": before.rlike(r"[\"'<(]\z"),
        "is_assigned": before.rlike(r"[:=]\W*\z"),
        "starts_sentence": before.rlike(r"(\A|[.!?\n])\s*\z"),
    }


def find_candidate_spans(docs: DataFrame) -> DataFrame:
    """Return each candidate's document key, ``kind`` index, ``start``, ``end``, votes and shape features."""
    lengths = {"length": length("value"), "advance": length("before") + length("value")}
    context = {
        "before": right("before", lit(_CONTEXT_CHARS)),
        "after": left("after", lit(1)),
    }
    features = {
        name: zeroifnull(expr.cast("int"))
        for name, expr in _build_feature_columns().items()
    }
    match_window = Window.partitionBy(*DOCUMENT_KEY, "kind").orderBy("turn")
    return (
        _extract_matches(docs)
        .withColumns(lengths | context)
        .withColumns(features)
        .drop("before", "value", "after")
        .distinct()
        .withColumn("end", F.sum("advance").over(match_window))
        .withColumn("start", col("end") - col("length"))
        .select(*DOCUMENT_KEY, "kind", "start", "end", *_FEATURES)
    )


def fit_span_model(candidates: DataFrame) -> SpanModel:
    """Fit on all candidates, collecting at most a few hundred feature combinations per kind."""
    feature_counts = sorted(candidates.groupBy("kind", *_FEATURES).count().collect())
    table = np.array(feature_counts, float).reshape(-1, len(_FEATURES) + 2)
    kind_ids = table[:, 0]
    features = table[:, 1:-1]
    counts = table[:, -1]
    votes = features[:, : len(LABELERS)]
    accuracies = weak_supervision.estimate_labeler_accuracies(votes, counts)
    soft_labels = weak_supervision.compute_soft_labels(votes, accuracies)
    classifiers = {
        kind.name: weak_supervision.fit_classifier(
            features, soft_labels, counts * (kind_ids == kind_id)
        )
        for kind_id, kind in enumerate(PII_KINDS)
    }
    return SpanModel(
        dict(zip(LABELERS, accuracies.tolist())),
        {name: weights.tolist() for name, weights in classifiers.items()},
    )


def _aggregate_spans_by_document(docs: DataFrame, threshold: float) -> DataFrame:
    candidates = settled(find_candidate_spans(docs), "candidate-spans")
    is_rule_based = col("kind").isin(
        [kind_id for kind_id, kind in enumerate(PII_KINDS) if kind.certain]
    )
    accepted = candidates.withColumn("score", fit_span_model(candidates).score()).where(
        when(is_rule_based, col("form") > 0).otherwise(col("score") >= threshold)
    )
    start = col("start")
    end = col("end")
    doc_window = Window.partitionBy(*DOCUMENT_KEY)
    prev_end = F.max(when(is_rule_based, end)).over(doc_window.orderBy(start))
    next_start = F.min(when(is_rule_based, start)).over(
        doc_window.orderBy(start.desc())
    )
    is_disjoint = (coalesce(prev_end, start) <= start) & (
        coalesce(next_start, end) >= end
    )
    kind_names = lit([kind.name for kind in PII_KINDS])

    def resolve_kind_name(span: Column) -> Column:
        return struct(span.start, span.end, get(kind_names, span.kind), span.score)

    sorted_spans = sort_array(collect_list(struct(start, "kind", end, "score")))
    return (
        accepted.withColumn("stays", is_rule_based | is_disjoint)
        .where("stays")
        .groupBy(DOCUMENT_KEY)
        .agg(
            transform(sorted_spans, resolve_kind_name).cast(_SPANS_TYPE).alias("spans")
        )
    )


def detect_pii(docs: DataFrame, threshold: float = 0.6) -> DataFrame:
    """Add a ``spans`` column with the ``start``, ``end``, ``kind`` and ``score`` of each PII span.

    Offsets are 0-based code point positions with an exclusive end. Spans are sorted by start, then
    in ``PII_KINDS`` order. Well-formed email addresses, IP addresses, card numbers and
    international phone numbers are always reported. Candidates of other kinds are included if
    their classifier score is at least ``threshold`` and they overlap none of those spans.

    Texts are searched in full; null and empty texts have no spans. Every row is returned with the
    spans of its own text, including duplicates and rows without an id. An existing ``spans`` column
    is overwritten.
    """
    joined = join_results(docs, _aggregate_spans_by_document(docs, threshold))
    return unpack_doc(joined, spans=coalesce("spans", array().cast(_SPANS_TYPE)))


def redact_spans(text: Column, spans: Column) -> Column:
    """Replace each span in ``text`` with ``[KIND]``. Overlapping spans share one placeholder."""

    def make_state(redacted: Column, offset: Column) -> Column:
        return struct(redacted.alias("done"), offset.cast("int").alias("reached"))

    def redact_span(acc: Column, span: Column) -> Column:
        gap = substring(text, acc.reached + 1, (span.start - acc.reached).cast("int"))
        with_placeholder = format_string("%s%s[%S]", acc.done, gap, span.kind)
        redacted = when(span.start >= acc.reached, with_placeholder).otherwise(acc.done)
        return make_state(redacted, greatest(acc.reached, span.end))

    def append_remainder(acc: Column) -> Column:
        return concat(acc.done, substr(text, acc.reached + 1))

    return aggregate(spans, make_state(lit(""), lit(0)), redact_span, append_remainder)
