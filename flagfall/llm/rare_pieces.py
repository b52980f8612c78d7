"""Choose a few rare pieces of each long line, so that any two close lines choose one in common.

A piece is a word or a pair of words, and all lines rank pieces in the same order. ``k`` edits leave
one of any ``k + 1`` disjoint pieces intact. So a line takes its pieces, rarest first, until it has
that many disjoint ones. Of the pieces that are intact between two close lines, both have then taken
the first (the prefix filter of Xiao, Wang and Lin, 2008).

That holds for any order. The frequencies behind it are estimated from a sample, which therefore
decides how many lines meet, but never which are found close.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_distinct,
    array_union,
    col,
    collect_list,
    concat,
    desc,
    explode,
    explode_outer,
    floor,
    get,
    ifnull,
    least,
    lit,
    log2,
    octet_length,
    shiftrightunsigned,
    sort_array,
    split,
    substring,
    transform,
    when,
    xxhash64,
    zip_with,
)

from flagfall.llm.frames import settled

# The share of the lines in which pieces are counted, and the bounds on the words in them.
_SAMPLE = 1 / 32
_FEWEST_WORDS = 100_000
_MOST_WORDS = 20_000_000

# At most so many common pieces are entered in a table, which has so many bytes for each of them.
_COMMON_PIECES, _SLOTS_PER_PIECE = 200_000, 5

# From its highest bits down, a rank has the frequency, a mark for single words, brevity and a hash.
_FREQUENCY_BIT = 56
_SINGLE_BIT = 55
_BREVITY_BIT = 52

# Of equally frequent pieces, those with a word of fewer bytes than this are taken last.
_LONG_WORD_LENGTH = 5


def _ngram_rank(*words: Column) -> Column:
    """The rank of one or two ``words``, without their frequency."""
    brevity = _LONG_WORD_LENGTH - least(
        *map(octet_length, words), lit(_LONG_WORD_LENGTH)
    )
    hashed = shiftrightunsigned(xxhash64(*words), 64 - _BREVITY_BIT)
    return brevity * 2**_BREVITY_BIT + hashed + (len(words) == 1) * 2**_SINGLE_BIT


def _bigram_ranks() -> Column:
    """The pair that begins with each of the ``words``. The last one ends with an empty word."""
    following = array_append(F.slice("words", 2, col("size")), "")
    return zip_with("words", following, lambda word, after: _ngram_rank(word, after))


def _unigram_ranks() -> Column:
    return transform("words", lambda word: _ngram_rank(word))


def _evaluate_once(value: Column) -> Column:
    """What a generator yields is computed once per line, rather than again for each piece."""
    return explode_outer(array(value))


def frequency_table(lines: DataFrame) -> bytes:
    """For each slot, about the logarithm of the number of ``lines`` with its commonest piece."""
    words = lines.agg(F.sum("size")).first()[0] or 1
    share = min(max(words * _SAMPLE, _FEWEST_WORDS), _MOST_WORDS, words) / words
    sample = lines.sample(share, 0).withColumn("words", split("line", " "))
    held = explode(array_union(_bigram_ranks(), _unigram_ranks())).alias("piece")
    counts = sample.select(held).groupBy("piece").count()
    commonest = (
        counts.where("count > 1").orderBy(desc("count"), "piece").limit(_COMMON_PIECES)
    )
    frequency = floor(log2("count")).alias("frequency")
    classes = (
        settled(commonest, "common-pieces")
        .groupBy(frequency)
        .agg(collect_list("piece"))
    )
    ascending = sorted(classes.collect())
    table = bytearray(
        _SLOTS_PER_PIECE * sum(len(pieces) for _, pieces in ascending) + 1
    )
    for entry, pieces in ascending:
        for piece in pieces:
            table[piece % len(table)] = entry
    return bytes(table)


def with_rarest_ngrams(
    lines: DataFrame, frequencies: bytes, words_per_edit: int
) -> DataFrame:
    """Each ``place`` and ``size``, with the ``ranks`` of its pieces and those of the ``rarest``.

    ``lines`` also have a ``line`` of ``size`` words with single blanks. The piece at index ``i`` of
    ``ranks`` begins at word ``i % size``.
    """

    def ranked(piece: Column) -> Column:
        entry = substring(
            lit(frequencies), (piece % len(frequencies) + 1).cast("int"), 1
        )
        return F.ascii(entry.cast("string")) * 2**_FREQUENCY_BIT + piece

    def is_dip(rank: Column, at: Column) -> Column:
        before, after = (ifnull(get("pairs", at + step), rank + 1) for step in (-1, 1))
        return (rank < before) & (rank <= after)

    def survivor(ranks: Column | str, spoiled: Column) -> Column:
        return get(sort_array(ranks), spoiled)

    # An edit spoils one word, two pairs, or one of the pairs that rank before both neighbours.
    edits = floor(col("size") / words_per_edit).cast("int")
    last_pair = least(
        survivor("pairs", 2 * edits), survivor(F.filter("pairs", is_dip), edits)
    )
    last_taken = least("last_pair", survivor("singles", edits))
    # Most lines have enough pairs that rank before any single word.
    singles = when(col("last_pair") < 2**_SINGLE_BIT, array())
    rarest = array_distinct(F.filter("ranks", lambda rank: rank <= col("last_taken")))
    return (
        lines.withColumn("words", split("line", " "))
        .withColumn("pairs", _evaluate_once(transform(_bigram_ranks(), ranked)))
        .withColumn("last_pair", last_pair)
        .withColumn("singles", singles.otherwise(transform(_unigram_ranks(), ranked)))
        .withColumn("ranks", concat("pairs", "singles"))
        .withColumn("last_taken", _evaluate_once(last_taken))
        .select("place", "size", "ranks", _evaluate_once(rarest).alias("rarest"))
    )
