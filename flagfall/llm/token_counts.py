"""Count the tokens of each document while tokenizing each distinct pre-token only once.

A pre-token is a span of text whose boundaries the tokenizer never merges across. A document's token
count is therefore the sum of occurrences times subword count over its pre-tokens, and token ids are
never stored.
"""

import os
import re
from collections.abc import Callable
from dataclasses import dataclass
from functools import partial
from itertools import accumulate, chain
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
import tokenizers
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    expr,
    floor,
    isnull,
    lit,
    log2,
    octet_length,
    when,
)
from pyspark.sql.pandas.types import from_arrow_schema

from flagfall.llm.arrays import Batches, iter_chunks, align_to_schema
from flagfall.llm.frames import (
    DOCUMENT_KEY,
    document_key,
    settled,
    unpack_doc,
    join_results,
)

Splitter = Callable[[pa.Array], pa.ListArray]

# Longer pre-tokens are never broadcast, which bounds the broadcast in bytes as well as in rows.
_MAX_BROADCAST_BYTES = 32

# Larger text chunks pre-aggregate more occurrences of a pre-token before the shuffle.
_CHUNK_BYTES = 2**22

_FREQUENCY_SCHEMA = pa.schema(
    {
        "doc_order": pa.int64(),
        "text_hash": pa.int64(),
        "tokens": pa.int64(),
        "pre_token": pa.string(),
        "occurrences": pa.int64(),
    }
)

# Synthetic text covering the whitespace patterns on which the splitters below differ.
_PROBE_TEXT = " It's  a test,\tof 12 things.\n\nTwo more:   é 漢字 \r\n 's end "


def _split_at(boundary: str, texts: pa.Array) -> pa.ListArray:
    return pa.array([re.split(boundary, text) for text in texts.to_pylist()])


# In order: for tokenizers that drop whitespace, that attach a space to the following text, and
# that also add a prefix space to every input.
_SPLITTERS: tuple[Splitter, ...] = (
    pc.ascii_split_whitespace,
    partial(_split_at, r"(?<=\S)(?= )"),
    partial(_split_at, r"(?s)(?<=[^ ▁]) (?=.)"),
)


@dataclass(frozen=True)
class _TokenizerFile:
    """A serialized tokenizer, shipped with each task so executors need no local copy."""

    suffix: str
    content: bytes

    def encoder(self) -> Callable[[list[str]], list[list[int]]]:
        if self.suffix == ".model":
            processor = sentencepiece.SentencePieceProcessor(model_proto=self.content)
            return partial(processor.encode, num_threads=1)
        # Spark already runs one task per core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        tokenizer = tokenizers.Tokenizer.from_buffer(self.content)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        encode = partial(tokenizer.encode_batch_fast, add_special_tokens=False)
        return lambda texts: [encoding.ids for encoding in encode(texts)]

    def splitter(self) -> Splitter:
        """Return the first splitter that preserves this tokenizer's output on the probe text."""
        encode = self.encoder()
        for split in _SPLITTERS:
            if (
                list(chain(*encode(split(pa.array([_PROBE_TEXT]))[0].as_py())))
                == encode([_PROBE_TEXT])[0]
            ):
                return split
        raise ValueError("this tokenizer merges across blanks, so it has no pre-tokens")


def _count_pre_tokens(split: Splitter, batches: Batches) -> Batches:
    """Yield the distinct pre-tokens of each text chunk, with their counts as ``uses``."""
    for chunk in iter_chunks(batches, "text", _CHUNK_BYTES):
        counts = pc.value_counts(split(chunk["text"].fill_null("")).flatten())
        yield pa.record_batch(counts.flatten(), ["pre_token", "uses"])


def _join_pre_token_frequencies(
    split: Splitter, common: pa.Table, batches: Batches
) -> Batches:
    """Join each document's pre-token frequencies to the subword counts of ``common`` pre-tokens.

    For each document, yield one row with the ``tokens`` total of the matched pre-tokens, and one
    row with the ``occurrences`` of each unmatched ``pre_token``, to be looked up later.
    """
    for chunk in iter_chunks(batches, "text", _CHUNK_BYTES):
        pre_tokens = split(chunk["text"].fill_null(""))
        encoded = pc.dictionary_encode(pre_tokens.flatten())
        doc_rows = pc.list_parent_indices(pre_tokens).to_numpy()
        pairs, counts = np.unique(
            doc_rows << 32 | encoded.indices.to_numpy(), return_counts=True
        )
        doc_rows, codes = pairs >> 32, pairs & 0xFFFFFFFF
        n_subwords = common["pieces"].take(
            pc.index_in(encoded.dictionary, common["pre_token"])
        )
        n_tokens = np.zeros(len(chunk), np.int64)
        np.add.at(
            n_tokens, doc_rows, counts * n_subwords.fill_null(0).to_numpy()[codes]
        )
        keys = chunk.select(DOCUMENT_KEY)
        is_rare = n_subwords.is_null().to_numpy()[codes]
        yield align_to_schema(
            keys.append_column("tokens", pa.array(n_tokens)), _FREQUENCY_SCHEMA
        )
        yield align_to_schema(
            keys.take(doc_rows[is_rare])
            .append_column("pre_token", encoded.dictionary.take(codes[is_rare]))
            .append_column("occurrences", pa.array(counts[is_rare])),
            _FREQUENCY_SCHEMA,
        )


def _with_subword_counts(tokenizer: _TokenizerFile, batches: Batches) -> Batches:
    encode = tokenizer.encoder()
    for batch in iter_chunks(batches, "pre_token"):
        n_subwords = [len(ids) for ids in encode(batch["pre_token"].to_pylist())]
        yield batch.append_column("pieces", pa.array(n_subwords, pa.int64()))


def _is_common(vocabulary: DataFrame, limit: int) -> Column:
    """Return a predicate matching at most ``limit`` of the most frequent short pre-tokens."""
    is_short = octet_length("pre_token") <= _MAX_BROADCAST_BYTES
    bucket = floor(4 * log2("uses"))
    histogram = sorted(
        vocabulary.where(is_short).groupBy(bucket).count().collect(), reverse=True
    )
    running_totals = accumulate(count for _, count in histogram)
    over_limit = (
        value for (value, _), total in zip(histogram, running_totals) if total > limit
    )
    return is_short & (bucket > next(over_limit, -1))


def count_tokens(
    docs: DataFrame, tokenizer_path: str | Path, max_broadcast_rows: int = 500_000
) -> DataFrame:
    """Add ``n_tokens`` to ``docs``: the token count of the full ``text``, adding no special tokens.

    ``tokenizer_path`` is a local ``.json`` file from the tokenizers library or a sentencepiece
    ``.model``. Subword counts for at most ``max_broadcast_rows`` common pre-tokens are sent to
    every task, so hot keys are never shuffled. The rest are looked up with a shuffle join.

    Null and empty texts have 0 tokens. Every row is returned with the count for its own text, even
    if it is a duplicate or its ``doc_id`` is null. An existing ``n_tokens`` column is replaced.
    """
    path = Path(tokenizer_path)
    tokenizer = _TokenizerFile(path.suffix, path.read_bytes())
    split = tokenizer.splitter()
    vocabulary = settled(
        docs.select("text")
        .mapInArrow(partial(_count_pre_tokens, split), "pre_token string, uses long")
        .groupBy("pre_token")
        .agg(F.sum("uses").alias("uses"))
        .mapInArrow(
            partial(_with_subword_counts, tokenizer),
            "pre_token string, uses long, pieces long",
        ),
        "pre-tokens",
    )
    is_common = _is_common(vocabulary, max_broadcast_rows)
    common = vocabulary.where(is_common).drop("uses").toArrow().combine_chunks()
    rare = vocabulary.where(~is_common).withColumn("salt", lit(0))
    frequencies = docs.select(*document_key(docs), "text").mapInArrow(
        partial(_join_pre_token_frequencies, split, common),
        from_arrow_schema(_FREQUENCY_SCHEMA),
    )
    # Salt null pre-tokens to avoid join skew; they would otherwise all land in one partition.
    salt = when(isnull("pre_token"), F.hash(*DOCUMENT_KEY)).otherwise(0)
    n_tokens = coalesce("tokens", col("occurrences") * col("pieces"))
    totals = (
        frequencies.withColumn("salt", salt)
        .join(rare.hint("merge"), ["pre_token", "salt"], "left")
        .groupBy(DOCUMENT_KEY)
        .agg(F.sum(n_tokens).alias("total"), F.count("tokens").alias("copies"))
    )
    return unpack_doc(join_results(docs, totals), n_tokens=expr("total div copies"))
