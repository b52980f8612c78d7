import pytest

import corpus_pipeline
from tests.llm.corpus import random_prose, make_df, random_words
from tests.support import assert_same_rows, list_scratch_purposes

DOCUMENTS_SCHEMA = (
    "doc_id long, text string, lang string, source string, n_chars long, kept string"
)


@pytest.fixture
def store(spark, tmp_path):
    def write_tables(
        documents: list[tuple], labels: list[tuple], benchmark: list[tuple]
    ) -> str:
        rows = [
            (doc_id, text, None, "web", text and len(text), "mine")
            for doc_id, text in documents
        ]
        tables = {
            "documents": make_df(spark, rows, DOCUMENTS_SCHEMA),
            "labels": make_df(spark, labels, "doc_id long, quality int"),
            "benchmark": make_df(spark, benchmark, "item_id long, text string"),
        }
        for name, df in tables.items():
            df.write.parquet(f"{tmp_path}/{name}.parquet")
        return str(tmp_path)

    return write_tables


def test_each_stage_removes_expected_documents(spark, dice, store):
    texts = {i: random_prose(dice, 30).replace("\n", " ") for i in range(60)}
    spam = {i: "buy now!! " * i for i in range(60, 90)}
    benchmark_text = " ".join(random_words(dice, 25))
    injected_docs = {
        100: texts[0],
        101: f"{texts[1]}\n{random_prose(dice)}",
        102: f"Two more. {texts[2]} And these.",
        103: f"{random_prose(dice)} {benchmark_text}. {random_prose(dice)}",
        105: f"Also this. {texts[3]} And that.".replace(". ", ".\n"),
        None: random_prose(dice),
    }
    rows = [*(texts | spam | injected_docs).items(), (5, texts[5]), (104, None)]
    labels = [(doc_id, int(doc_id in texts)) for doc_id in texts | spam]
    data_dir = store(rows, labels, [(1, benchmark_text)])

    docs_df = spark.read.parquet(f"{data_dir}/documents.parquet")
    removed_ids = {}
    for name, stage in corpus_pipeline.STAGES:
        stage(spark, docs_df, data_dir).write.parquet(f"{data_dir}/{name}")
        input_df = docs_df
        docs_df = spark.read.parquet(f"{data_dir}/{name}")
        assert docs_df.drop("epoch").dtypes == input_df.dtypes
        removed_df = (
            input_df.dropna(subset="text")
            .select("doc_id")
            .exceptAll(docs_df.select("doc_id"))
        )
        removed_ids[name] = {row.doc_id for row in removed_df.collect()}
    assert removed_ids == {
        "quality": set(spam),
        "line_dedup": {100, 102},
        "near_dedup": {5, 105},
        "decontamination": {103},
        "mixing": set(),
    }
    assert texts[1] not in docs_df.where("doc_id = 101").first().text
    assert docs_df.where("n_chars != length(text) OR kept != 'mine'").isEmpty()
    assert_same_rows(corpus_pipeline.run(spark, data_dir), docs_df)


def test_empty_input_returns_no_rows_and_retains_only_mixing_output(
    spark, store, shared
):
    assert corpus_pipeline.run(spark, store([], [], [])).count() == 0
    assert list_scratch_purposes(shared) == ["mixing"]


def test_failed_run_resumes_after_last_completed_stage(spark, store, monkeypatch):
    data_dir = store([(i, "abc") for i in range(8)], [], [])
    calls = []

    def make_filter_stage(condition: str) -> corpus_pipeline.Stage:
        def stage(spark, docs, sf_dir):
            calls.append(condition)
            return docs.where(condition)

        return stage

    def run_pipeline(second_condition: str):
        stages = [
            ("first", make_filter_stage("doc_id < 4")),
            ("second", make_filter_stage(second_condition)),
        ]
        monkeypatch.setattr(corpus_pipeline, "STAGES", stages)
        return corpus_pipeline.run_with_checkpoints(
            spark, data_dir, f"{data_dir}/output"
        )

    failing_condition = "doc_id < 3 OR raise_error('stopped')"
    with pytest.raises(Exception, match="stopped"):
        run_pipeline(failing_condition)
    expected = [
        (0, "input", "web", 8, 24),
        (1, "first", "web", 4, 12),
        (2, "second", "web", 2, 6),
    ]
    assert_same_rows(run_pipeline("doc_id < 2"), expected)
    assert calls == ["doc_id < 4", failing_condition, "doc_id < 2"]
