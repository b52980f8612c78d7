"""Queries that run each corpus operator on a dataset directory with production settings."""

import os
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_max,
    col,
    concat_ws,
    crc32,
    length,
    octet_length,
    sha2,
    size,
    transform,
    zeroifnull,
)

from flagfall.llm import (
    decontamination,
    line_dedup,
    main_text,
    mixing,
    near_dedup,
    pii,
    quality,
    search,
    token_counts,
    toxicity,
)
from flagfall.llm.pii_kinds import PII_KINDS

# Assigned round-robin to sources sorted by name.
SOURCE_WEIGHTS = (5, 2, 1)

TOKENIZER_FILE = "word_bpe_49k.json"
CONTEXT_TOKENS = 2048


def read_table(spark: SparkSession, sf_dir: str, name: str) -> DataFrame:
    """Read a Parquet table from the dataset directory."""
    return spark.read.parquet(f"{sf_dir.rstrip('/')}/{name}.parquet")


def quality_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Score each document's quality, holding out a third of the labels from training."""
    docs, labels = (read_table(spark, sf_dir, name) for name in ("documents", "labels"))
    held_out = (crc32(col("doc_id").cast("string").cast("binary")) % 3).eqNullSafe(1)
    scored = quality.score_quality(
        docs, quality.fit_quality_model(docs, labels.where(~held_out))
    )
    return scored.select("doc_id", held_out.alias("held_out"), "score", "predicted")


def nearest_embeddings(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find the 20 nearest neighbours by inner product for every 20th embedding, excluding itself."""
    vectors = read_table(spark, sf_dir, "embeddings").select(
        "vec_id", search.quantize("embedding", 64).alias("vector")
    )
    return search.search_top_k(vectors.where(col("vec_id") % 20 == 0), vectors, k=20)


def deduplicated_lines(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Remove exact and near duplicates of earlier lines from each document."""
    deduplicated = line_dedup.dedup_lines(read_table(spark, sf_dir, "documents"))
    return deduplicated.select(
        "doc_id", "text", size("removed_lines").cast("long").alias("n_removed")
    )


def document_tokens(
    spark: SparkSession, sf_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Count bytes and tokens per document, and flag documents that exceed the context window."""
    path = Path(tokenizer_dir or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)
    docs = read_table(spark, sf_dir, "documents")
    with_byte_counts = docs.withColumn(
        "n_bytes", zeroifnull(octet_length("text")).cast("long")
    )
    return token_counts.count_tokens(with_byte_counts, path).select(
        "doc_id",
        "n_bytes",
        "n_tokens",
        (col("n_tokens") > CONTEXT_TOKENS).alias("over_limit"),
    )


def personal_data(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return all PII spans per document, plus counts and a digest for the rule-based kinds."""
    rule_based_kinds = [kind.name for kind in PII_KINDS if kind.certain]

    def filter_spans(*kind_names: str) -> Column:
        return F.filter("spans", lambda span: span.kind.isin(*kind_names))

    def format_spans(spans: Column | str) -> Column:
        formatted = transform(
            spans, lambda span: concat_ws(":", span.kind, span.start, span.end)
        )
        return array_join(formatted, ",")

    return pii.detect_pii(read_table(spark, sf_dir, "documents")).select(
        "doc_id",
        *[
            size(filter_spans(name)).cast("long").alias(f"n_{name}")
            for name in rule_based_kinds
        ],
        sha2(format_spans(filter_spans(*rule_based_kinds)), 256).alias("base_sha256"),
        format_spans("spans").alias("spans"),
    )


def toxicity_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's insult, contempt and toxicity probabilities, and whether it is flagged."""
    docs, labels = (read_table(spark, sf_dir, name) for name in ("documents", "labels"))
    model = toxicity.fit_toxicity_model(docs, labels, seeds=toxicity.CATEGORY_SEEDS)
    score_cols = [f"{name}_score" for name in model.categories]
    return toxicity.score_toxicity(docs, model).select("doc_id", *score_cols, "flagged")


def source_mixture(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute each document's word allocation for a mixture the same size as the corpus."""
    docs = read_table(spark, sf_dir, "documents")
    plan = mixing.plan_mixture(docs, mixing.assign_cyclic_weights(docs, SOURCE_WEIGHTS))
    return plan.select("doc_id", "size", "source_size", "target", "taken")


def benchmark_leaks(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Flag benchmark contamination per document, with the leaked item count and maximum match scores."""
    items = decontamination.split_question_answer(
        read_table(spark, sf_dir, "benchmark")
    )
    max_scores = [
        zeroifnull(array_max(f"leaks.{name}")).alias(name)
        for name in ("bm25", "question_overlap", "answer_overlap")
    ]
    return decontamination.find_leaks(
        read_table(spark, sf_dir, "documents"), items
    ).select(
        "doc_id",
        "contaminated",
        size("leaks").cast("long").alias("n_items"),
        *max_scores,
    )


def page_articles(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Extract each web page's main text using a model trained on pages with article markup."""
    pages = read_table(spark, sf_dir, "pages")
    model = main_text.fit_extractor(main_text.label_by_markup(pages))
    return main_text.extract_main_text(pages, model).select(
        "page_id", "url", "text", length("text").cast("long").alias("n_chars")
    )


def near_duplicates(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Assign each document to a near-duplicate group using four-word shingles."""
    return near_dedup.find_near_duplicate_groups(
        read_table(spark, sf_dir, "documents"), shingle_words=4
    )
