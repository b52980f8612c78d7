"""Helpers for building small test corpora. All text is generated from random syllables."""

import random
from collections.abc import Iterable

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

_SYLLABLES = "ba de fi go hu ka le mi no pu ra se ti vo wu ña zé ßo".split()


def random_words(rng: random.Random, count: int) -> list[str]:
    return ["".join(rng.choices(_SYLLABLES, k=rng.randint(1, 3))) for _ in range(count)]


def random_prose(rng: random.Random, num_sentences: int = 8) -> str:
    """Generate sentences of 6 to 14 words, some followed by a line break."""
    sentences = [
        " ".join(random_words(rng, rng.randint(6, 14))).capitalize()
        for _ in range(num_sentences)
    ]
    return "".join(
        sentence + rng.choice([". ", ". ", ".\n"]) for sentence in sentences
    ).strip()


def make_df(spark: SparkSession, rows: Iterable[tuple], schema_ddl: str) -> DataFrame:
    schema = StructType.fromDDL(schema_ddl)
    records = [dict(zip(schema.names, row)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )


def make_documents_df(
    spark: SparkSession, rows: Iterable[tuple], *extra_columns: str
) -> DataFrame:
    """Build ``(doc_id, text)`` rows in three partitions, with ``extra_columns`` to test name collisions."""
    docs_df = make_df(spark, rows, "doc_id long, text string").repartition(3)
    return docs_df.select("*", *[lit("mine").alias(name) for name in extra_columns])
