import os
from pathlib import Path

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_list, md5
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from flagfall.llm import queries
from flagfall.llm.token_counts import count_tokens
from tests.llm.corpus import make_documents_df, random_prose
from tests.support import assert_same_rows, to_tuples

TEXT_FRAGMENTS = [
    " ",
    " ",
    "  ",
    "\n",
    "\t",
    "\x0b",
    "\x1c",
    " ",
    "́",
    "J̌",
    "İ",
    "ΟΣ",
    "▁",
]
TEXT_FRAGMENTS += [
    "the",
    "It",
    "'s",
    "'LL",
    "42",
    "…",
    "😀",
    "漢字",
    "\0",
    "<|endoftext|>",
    "<s>",
    ".",
    "-",
]


def reference_token_counts(tokenizer_file: str, texts: list[str | None]) -> list[int]:
    path, texts = f"{os.environ['TOKENIZER_DIR']}/{tokenizer_file}", [
        text or "" for text in texts
    ]
    if tokenizer_file.endswith(".model"):
        return list(map(len, SentencePieceProcessor(model_file=path).encode(texts)))
    return list(
        map(
            len, Tokenizer.from_file(path).encode_batch(texts, add_special_tokens=False)
        )
    )


@pytest.mark.parametrize(
    "name", ["word_bpe_49k.json", "byte_bpe_50k.json", "piece_bpe_32k.model"]
)
def test_edge_case_token_counts_match_reference_tokenizer(spark, dice, name):
    rows = [(i, "".join(dice.choices(TEXT_FRAGMENTS, k=i % 30))) for i in range(400)]
    rows += [
        rows[7],
        rows[7],
        (7, "same id"),
        (None, "no id"),
        (None, "either"),
        (900, None),
    ]
    rows += [(901, random_prose(dice, 10_000)), (902, "x" * 50_000)]
    path = Path(os.environ["TOKENIZER_DIR"], name)
    result_df = count_tokens(
        make_documents_df(spark, rows, "n_tokens", "copies"),
        path,
        max_broadcast_rows=60,
    )
    counts = reference_token_counts(name, [text for _, text in rows])
    assert_same_rows(
        result_df, [(*row, count, "mine") for row, count in zip(rows, counts)]
    )


def test_query_counts_tokens_for_every_document(spark, sample_dir):
    ids, texts = zip(
        *to_tuples(queries.read_table(spark, sample_dir, "documents")["doc_id", "text"])
    )
    counts = reference_token_counts(queries.TOKENIZER_FILE, texts)
    expected = [
        (doc_id, len(text.encode()), n, n > 2048)
        for doc_id, text, n in zip(ids, texts, counts)
    ]
    assert_same_rows(queries.document_tokens(spark, sample_dir), expected)


@pytest.mark.parametrize("doc_id", [None, 0])
def test_texts_with_same_id_are_counted_separately_on_hash_collision(spark, doc_id):
    texts_df = spark.range(400_000).select(md5(col("id").cast("string")).alias("text"))
    hash_groups_df = texts_df.groupBy(F.hash("text")).agg(
        collect_list("text").alias("texts")
    )
    texts = [
        text
        for row in hash_groups_df.where("size(texts) > 1").collect()
        for text in row.texts
    ]
    path = Path(os.environ["TOKENIZER_DIR"], queries.TOKENIZER_FILE)
    result_df = count_tokens(
        make_documents_df(spark, [(doc_id, text) for text in texts]), path
    )
    assert texts
    assert_same_rows(
        result_df.drop("doc_id"), zip(texts, reference_token_counts(path.name, texts))
    )


def test_empty_input_returns_no_rows(spark):
    path = Path(os.environ["TOKENIZER_DIR"], queries.TOKENIZER_FILE)
    assert count_tokens(make_documents_df(spark, []), path).count() == 0
