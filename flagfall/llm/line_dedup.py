"""Remove lines that are exact or near duplicates of an earlier line.

Two lines are one edit apart if deleting a word from one gives the other, or if deleting the word at
the same position from both makes them equal. Each line therefore emits its hashed deletion variants
as join keys (Bocek, Hunt and Stiller, 2007). Three optimizations keep the cost linear:

* Exact duplicates are collapsed first, so each distinct line is processed once.
* An edit leaves one half of a line intact. Lines that share neither half with any other line cannot
  match, and emit no variants.
* Each variant is joined only to the earliest line with the same key.

Long lines may differ by more than one edit; :mod:`flagfall.llm.long_lines` handles those.

Only built-in Spark functions are used. Both sides of every join grow with the corpus, so neither is
broadcast; where one side carries full texts, a shuffle hash join avoids sorting them.
"""

from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_distinct,
    array_except,
    array_join,
    array_size,
    bit_xor,
    coalesce,
    col,
    collect_set,
    explode,
    first,
    get,
    greatest,
    inline,
    lit,
    octet_length,
    posexplode,
    rand,
    regexp_replace,
    sequence,
    shiftright,
    size,
    sort_array,
    split,
    struct,
    substring_index,
    transform,
    trim,
    when,
    xxhash64,
)

from flagfall.llm.frames import (
    DOCUMENT_KEY,
    WORD_PATTERN,
    document_key,
    settled,
    materialize_with_cleanup,
    unpack_doc,
    join_results,
)
from flagfall.llm.long_lines import union_long_line_duplicates
from flagfall.llm.segments import find_segment_pairs

# Sentinels for the position of a deleted word: no deletion, or a deletion at any position.
_NONE, _ANY = -1, -2

_DIGEST_COLUMNS = ["digest", "digest_check"]

# Match types (the ``clue`` column): two lines share all words, one half, or a segment.
_COPY, _HALF, _SEGMENT = range(3)

# Line size in bytes from which deletion variants detect a single edit faster than edit distance.
_HUGE_LINE_THRESHOLD = 20_000

# Fraction of lines sampled to detect frequent segments.
_SAMPLE_FRACTION = 0.01


def _words(line: Column | str) -> Column:
    return split(line, " ")


def _has_min_words(count: int) -> Column:
    """Check whether ``line`` has at least ``count`` words, without splitting it."""
    return octet_length(substring_index("line", " ", count - 1)) < octet_length("line")


def _split_normalized_lines() -> Column:
    """Split ``text`` into lines, collapsing each run of whitespace to a single space."""
    text = col("text")
    needs_normalization = reduce(
        or_, [text.contains(space) for space in ("  ", *"\t\v\f\r")]
    )
    normalized = regexp_replace(text, r"[\x20\x09\x0B-\x0D]{2,}|[\x09\x0B-\x0D]", " ")
    return split(when(needs_normalization, normalized).otherwise(text), "\n")


def _hash_line(name: str = "digest") -> Column:
    return xxhash64(lit(name), "line").alias(name)


def _line_position() -> Column:
    """Return a line's corpus position as the ``place`` struct. Earlier lines sort first."""
    return struct(*DOCUMENT_KEY, "line_no").alias("place")


def _hash_line_halves(words: Column, min_words: int) -> Column:
    """Hash a line's prefixes and suffixes. Lines one edit apart share at least one hash."""
    hashes = []
    # Both lines are sliced by the shorter one's length. Rounding usually makes the widths equal.
    for shorter_length in (size(words), size(words) - 1):
        half = shiftright(shorter_length, 1)
        width = when(half < 4, greatest(half, lit(1))).otherwise(half - half % 4)
        prefix = F.slice(words, 1, width)
        suffix = F.slice(words, -width, width)
        hashes += [xxhash64(prefix), xxhash64(width, suffix)]
    return when(size(words) >= min_words, array_distinct(array(*hashes)))


def _explode_lines(docs: DataFrame) -> DataFrame:
    """Return one row per non-blank ``line``, with whitespace normalized."""
    numbered_lines = posexplode(_split_normalized_lines()).alias("line_no", "line")
    # Using a generator makes Spark compute the key once per document instead of once per line.
    keyed_docs = docs.select(inline(array(struct(*document_key(docs), "text"))))
    lines = keyed_docs.select(*DOCUMENT_KEY, numbered_lines)
    return lines.withColumn("line", trim("line")).where(col("line") != "")


def _summarize_lines(docs: DataFrame, min_words: int, words_per_edit: int) -> DataFrame:
    """Return each line's ``place``, digests and ``halves``, plus the ``line`` text for a sample."""
    # Segment matching finds all near duplicates among longer lines, so they need no variants.
    needs_halves = ~_has_min_words(2 * words_per_edit + 1) | (
        octet_length("line") >= _HUGE_LINE_THRESHOLD
    )
    tokenized = _explode_lines(docs).withColumn(
        "words", _words(when(needs_halves, col("line")))
    )
    halves = _hash_line_halves(col("words"), min_words).alias("halves")
    sampled_line = when(rand(0) < _SAMPLE_FRACTION, col("line")).alias("line")
    return tokenized.select(
        _line_position(), *map(_hash_line, _DIGEST_COLUMNS), halves, sampled_line
    )


def _find_long_line_pairs(
    docs: DataFrame, summaries: DataFrame, min_words: int, words_per_edit: int
) -> DataFrame:
    """Find segment pairs among lines long enough to allow more than one edit."""
    is_long = _has_min_words(max(min_words, 2 * words_per_edit))
    columns = "line", _hash_line(), xxhash64(*DOCUMENT_KEY).alias("document")
    sources = _explode_lines(docs), summaries.select("place.*", "line")
    lines, sample = (df.where(is_long).select(*columns) for df in sources)
    return find_segment_pairs(lines, sample, _SAMPLE_FRACTION, words_per_edit)


def _filter_duplicate_keys(df: DataFrame, key: str) -> DataFrame:
    """Keep rows whose ``key`` occurs more than once. Spark can split skewed keys in this join."""
    duplicate_keys = settled(
        df.groupBy(key).count().where("count > 1").select(key), "shared-keys"
    )
    return df.join(duplicate_keys.hint("merge"), key, "semi")


def _find_duplicate_candidates(summaries: DataFrame, pairs: DataFrame) -> DataFrame:
    """Return the position and match type of exact duplicates and near-duplicate candidates."""
    paired_digests = pairs.select(
        explode(array("digest", "other")).alias("digest")
    ).distinct()
    first_lines = settled(
        summaries.groupBy(_DIGEST_COLUMNS).agg(
            F.min("place").alias("place"),
            first("halves").alias("halves"),
            F.count("*").alias("copies"),
        ),
        "first-lines",
    )
    duplicated = first_lines.where("copies > 1").select(
        *_DIGEST_COLUMNS, col("place").alias("first")
    )
    candidates_by_type = {
        _COPY: summaries.join(duplicated.hint("merge"), _DIGEST_COLUMNS).where(
            "place != first"
        ),
        _HALF: _filter_duplicate_keys(
            first_lines.select("place", explode("halves").alias("half")), "half"
        ),
        _SEGMENT: first_lines.join(
            paired_digests.hint("shuffle_hash"), "digest", "semi"
        ),
    }
    positions = [
        df.select("place", lit(match_type).alias("clue"))
        for match_type, df in candidates_by_type.items()
    ]
    return reduce(DataFrame.union, positions)


def _attach_line_text(docs: DataFrame, candidates: DataFrame) -> DataFrame:
    """Return the distinct ``candidates`` with their ``line`` text."""
    entries = collect_set(struct("line_no", "clue")).alias("wanted")
    candidates_by_doc = (
        candidates.select("place.*", "clue").groupBy(DOCUMENT_KEY).agg(entries)
    )
    return (
        docs.select(*document_key(docs), "text")
        .join(
            settled(candidates_by_doc, "suspect-places").hint("shuffle_hash"),
            DOCUMENT_KEY,
        )
        .withColumn("lines", _split_normalized_lines())
        .select(*DOCUMENT_KEY, inline(array(struct("lines", "wanted"))))
        .select(*DOCUMENT_KEY, "lines", inline("wanted"))
        .select(
            *DOCUMENT_KEY,
            "line_no",
            "clue",
            trim(get("lines", "line_no")).alias("line"),
        )
        .distinct()
        .select(_line_position(), "clue", "line")
    )


def _variants(lines: DataFrame) -> DataFrame:
    """Hash each full line and each of its deletion variants, one per ``deleted`` position.

    A hash is the XOR of the (position, word) hashes. Deleting a word shifts the following words by
    one position, so a cumulative XOR gives all variants of a line in a single pass.
    """
    # The trailing empty word does not affect the hash, so deleting it yields the full line.
    numbered_words = posexplode(array_append(_words("line"), "")).alias(
        "position", "word"
    )
    position = col("position")
    is_word = col("word") != ""
    word_hash, shifted_hash = (
        when(is_word, xxhash64("word", idx)).otherwise(0)
        for idx in (position, position - 1)
    )
    line_window = Window.partitionBy("place.doc_order", "place").orderBy(position)
    running_window = line_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    full_window = line_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    prefix_correction = bit_xor(word_hash.bitwiseXOR(shifted_hash)).over(running_window)
    variant = (
        bit_xor(shifted_hash)
        .over(full_window)
        .bitwiseXOR(prefix_correction)
        .bitwiseXOR(word_hash)
    )
    deleted = when(is_word, position).otherwise(_NONE)
    words = lines.repartition("place").select("place", numbered_words)
    return words.select("place", deleted.alias("deleted"), variant.alias("variant"))


def _find_earliest_matches(variants: DataFrame) -> DataFrame:
    """Return each line's earliest preceding variant match, with both deleted positions."""
    deleted = col("deleted")

    def explode_slots(full_line_slot: int, deletion_slot: int) -> DataFrame:
        deletion_slots = when(deleted != _NONE, array(deleted, lit(deletion_slot)))
        return variants.withColumn(
            "slot", explode(deletion_slots.otherwise(lit([full_line_slot])))
        )

    posting = struct(col("place").alias("earlier"), deleted.alias("deleted_earlier"))
    earliest_postings = (
        explode_slots(_NONE, _ANY)
        .groupBy("variant", "slot")
        .agg(F.min(posting).alias("offer"))
    )
    return (
        explode_slots(_ANY, _NONE)
        .join(
            settled(earliest_postings, "earliest-variants").hint("merge"),
            ["variant", "slot"],
        )
        .where(col("offer.earlier") < col("place"))
        .groupBy("place")
        .agg(F.min(struct("offer.*", deleted)).alias("match"))
        .select("place", "match.*")
    )


def _find_single_edit_duplicates(lines: DataFrame) -> DataFrame:
    """Return the positions of the distinct ``lines`` that are one edit from an earlier line."""
    matches = _find_earliest_matches(
        settled(
            _filter_duplicate_keys(settled(_variants(lines), "variants"), "variant"),
            "shared-variants",
        )
    )

    def drop_word(line_col: str, position_col: str) -> Column:
        return F.filter(_words(line_col), lambda _, idx: idx != col(position_col))

    return (
        matches.join(lines, "place")
        .join(lines.toDF("earlier", "earlier_line"), "earlier")
        .where(
            drop_word("line", "deleted") == drop_word("earlier_line", "deleted_earlier")
        )
        .select("place")
    )


def _find_lines_to_remove(
    docs: DataFrame, min_words: int, words_per_edit: int
) -> DataFrame:
    """Return the ``removed`` line numbers for each document that has duplicate lines."""
    spark = docs.sparkSession
    match_type = col("clue")
    summaries = settled(_summarize_lines(docs, min_words, words_per_edit), "lines")
    pairs = materialize_with_cleanup(
        spark,
        lambda: _find_long_line_pairs(docs, summaries, min_words, words_per_edit),
        "segment-pairs",
    )
    candidates = materialize_with_cleanup(
        spark, lambda: _find_duplicate_candidates(summaries, pairs), "clues"
    )
    candidate_lines = settled(
        _attach_line_text(docs, candidates.where(match_type != _COPY)), "suspect-lines"
    )
    half_matches = candidate_lines.where(match_type == _HALF).drop("clue")
    near_duplicates = materialize_with_cleanup(
        spark, lambda: _find_single_edit_duplicates(half_matches), "edited-lines"
    )
    if not pairs.isEmpty():
        long_lines = candidate_lines.where(match_type == _SEGMENT).select(
            "place", "line", _hash_line()
        )
        near_duplicates = union_long_line_duplicates(
            near_duplicates, long_lines, pairs, words_per_edit
        )
    return (
        near_duplicates.union(candidates.where(match_type == _COPY).select("place"))
        .groupBy("place.doc_order", "place.text_hash")
        .agg(sort_array(collect_set("place.line_no")).alias("removed"))
    )


def _rewrite_documents(
    docs: DataFrame, min_words: int, words_per_edit: int
) -> DataFrame:
    """Return each row as ``doc``, with its deduplicated ``text`` and ``removed`` line numbers."""
    if min_words < 2:
        raise ValueError("min_words must be at least 2")
    if words_per_edit < 2:
        raise ValueError("words_per_edit must be at least 2")
    removals = materialize_with_cleanup(
        docs.sparkSession,
        lambda: _find_lines_to_remove(docs, min_words, words_per_edit),
        "removals",
    )
    retained_indices = array_except(
        sequence(lit(0), array_size("lines") - 1), "removed"
    )
    deduped_text = array_join(
        transform(retained_indices, lambda idx: get("lines", idx)), "\n"
    )
    has_removals = col("removed").isNotNull()
    return (
        join_results(docs, removals.hint("shuffle_hash"))
        .withColumn("lines", when(has_removals, split("doc.text", "\n")))
        .withColumn("text", when(has_removals, deduped_text).otherwise(col("doc.text")))
        .withColumn("removed", coalesce("removed", array().cast("array<int>")))
    )


def dedup_lines(
    docs: DataFrame, min_words: int = 6, words_per_edit: int = 10
) -> DataFrame:
    """Remove duplicate lines from ``text`` and list their 0-based numbers in ``removed_lines``.

    A line is removed if an earlier line, ordered by ``doc_id`` and line number, has the same words.
    It is also removed if both have at least ``min_words`` words and are within the allowed number
    of word insertions, deletions and substitutions, even if the earlier line is itself removed. One
    edit is allowed per ``words_per_edit`` words of the shorter line, with a minimum of one.
    Matching is case-sensitive and ignores differences in whitespace.

    Blank lines are always kept, and null and empty texts are returned unchanged. Texts and lines
    may be of any length. Rows with a null ID sort last, and different texts with the same ID are
    ordered by hash. Duplicate rows count as one document and get the same result. Other columns
    pass through, except that an existing ``removed_lines`` column is replaced.
    """
    rewritten = _rewrite_documents(docs, min_words, words_per_edit)
    return unpack_doc(rewritten, text=col("text"), removed_lines=col("removed"))


def drop_duplicate_lines(
    docs: DataFrame, min_words: int = 6, words_per_edit: int = 10
) -> DataFrame:
    """Like :func:`dedup_lines`, but adds no column and drops documents that lose all words."""
    rewritten = _rewrite_documents(docs, min_words, words_per_edit)
    rewritten = rewritten.where(
        (size("removed") == 0) | col("text").rlike(WORD_PATTERN)
    )
    return unpack_doc(rewritten, text=col("text"))
