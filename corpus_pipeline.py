"""Turn raw documents into a training mix: filter, deduplicate, decontaminate and reweight them.

Each stage takes the Spark session, the previous stage's output and the dataset directory. All
stages except the last preserve the input columns. Empty input produces empty output. See each
operator's docstring for how it handles nulls and duplicate rows.

    spark-submit corpus_pipeline.py DATASET OUTPUT
"""

import argparse
from collections.abc import Callable, Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, length, lit, zeroifnull

from flagfall.llm import decontamination, line_dedup, mixing, near_dedup, quality
from flagfall.llm.frames import materialize_with_cleanup
from flagfall.llm.queries import SOURCE_WEIGHTS, read_table
from flagfall.session import build_session
from flagfall.sources.scratch import scratch_scope
from flagfall.sources.storage import Location
from flagfall.sources.swap import DirectorySwap

Stage = Callable[[SparkSession, DataFrame, str], DataFrame]


def _recompute_n_chars(docs: DataFrame) -> DataFrame:
    return docs.withColumn("n_chars", length("text").cast("long"))


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop low-quality documents using a model trained on the dataset's labelled documents."""
    training_docs, labels = (
        read_table(spark, sf_dir, name) for name in ("documents", "labels")
    )
    return quality.drop_low_quality(
        docs, quality.fit_quality_model(training_docs, labels)
    )


def dedup_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate lines, keeping the first occurrence, and drop documents with only duplicates."""
    return _recompute_n_chars(line_dedup.drop_duplicate_lines(docs))


def dedup_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the smallest id from each cluster of near-duplicates."""
    return near_dedup.drop_near_duplicates(docs)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents contaminated with an item from the dataset's benchmark."""
    benchmark_items = decontamination.split_question_answer(
        read_table(spark, sf_dir, "benchmark")
    )
    return decontamination.drop_contaminated(docs, benchmark_items)


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample by source weight to the input's word count, one row per document and ``epoch``."""
    return _recompute_n_chars(
        mixing.mix_sources(docs, mixing.assign_cyclic_weights(docs, SOURCE_WEIGHTS))
    )


STAGES: list[tuple[str, Stage]] = [
    ("quality", filter_quality),
    ("line_dedup", dedup_lines),
    ("near_dedup", dedup_documents),
    ("decontamination", decontaminate),
    ("mixing", mix),
]


def _run_stages(
    stages: Sequence[tuple[str, Stage]], spark: SparkSession, sf_dir: str
) -> DataFrame:
    if not stages:
        return read_table(spark, sf_dir, "documents")
    *upstream, (name, stage) = stages
    return materialize_with_cleanup(
        spark, lambda: stage(spark, _run_stages(upstream, spark, sf_dir), sf_dir), name
    )


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on a dataset's documents and return the training mix.

    Each stage's output is materialized as Parquet in the shared scratch directory. It is deleted
    once the next stage has written its own output, so at most two exist at a time.
    """
    return _run_stages(STAGES, spark, sf_dir)


def _compute_stage_metrics(step: int, stage_name: str, docs: DataFrame) -> DataFrame:
    return docs.groupBy(
        lit(step).alias("step"), lit(stage_name).alias("stage"), "source"
    ).agg(
        count("*").alias("documents"), zeroifnull(F.sum("n_chars")).alias("characters")
    )


def run_with_checkpoints(spark: SparkSession, sf_dir: str, output: str) -> DataFrame:
    """Like :func:`run`, but checkpoint each stage's result to ``output/<stage>``.

    A checkpoint directory appears only once it is complete, and checkpointed stages are skipped. An
    interrupted run therefore resumes where it stopped, and a new dataset needs a new ``output``.
    Returns ``documents`` and ``characters`` counts per ``source`` for the input and each ``stage``.
    """
    docs = read_table(spark, sf_dir, "documents")
    stage_metrics = [_compute_stage_metrics(0, "input", docs)]
    for step, (name, stage) in enumerate(STAGES, start=1):
        checkpoint = DirectorySwap(Location(spark, output) / name)
        checkpoint.finish()
        if not checkpoint.live.exists():
            staging_dir = checkpoint.new_draft()
            with scratch_scope():
                stage(spark, docs, sf_dir).write.parquet(staging_dir.path)
            checkpoint.replace_all(staging_dir)
        docs = spark.read.parquet(checkpoint.live.path)
        stage_metrics.append(_compute_stage_metrics(step, name, docs))
    return reduce(DataFrame.union, stage_metrics)


def main(argv: Sequence[str] | None = None) -> None:
    parser = argparse.ArgumentParser(description=__doc__.partition("\n")[0])
    parser.add_argument(
        "dataset", help="folder with the tables documents, labels and benchmark"
    )
    parser.add_argument(
        "output", help="folder for the stages' results; the same one resumes a run"
    )
    options = parser.parse_args(argv)
    metrics_df = run_with_checkpoints(
        build_session("corpus-pipeline"), options.dataset, options.output
    )
    totals = [F.sum(name).alias(name) for name in ("documents", "characters")]
    metrics_df.groupBy("step", "stage").agg(*totals).orderBy("step").show()


if __name__ == "__main__":
    main()
