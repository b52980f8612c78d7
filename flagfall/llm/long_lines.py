"""Find long lines that are near duplicates of an earlier line, by word-level edit distance.

Two lines may differ by one edit per ``words_per_edit`` words of the shorter line. Candidate pairs
from :mod:`flagfall.llm.segments` are compared directly. Lines with hot segment keys first pass a
second lossless filter: they are paired only if they share one of the rare n-grams selected by
:mod:`flagfall.llm.rare_pieces`. All remaining pairs are verified by edit distance.
"""

from itertools import product

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    array_join,
    array_max,
    array_position,
    bit_count,
    call_function,
    char,
    col,
    collect_list,
    concat,
    count,
    decode,
    explode,
    floor,
    get,
    greatest,
    inline,
    isnull,
    least,
    levenshtein,
    lit,
    log2,
    lpad,
    octet_length,
    pmod,
    reverse,
    sequence,
    shiftright,
    size,
    split,
    struct,
    substring,
    transform,
    unhex,
    when,
    xxhash64,
    zeroifnull,
    zip_with,
)

from flagfall.llm.frames import settled, materialize_with_cleanup
from flagfall.llm.rare_pieces import frequency_table, with_rarest_ngrams

# Approximate number of postings per n-gram that a line is compared with before trying the rest.
_MAX_EARLIEST_POSTINGS = 16

# Number of 64-bit integers in the parity sketch, computed for lines with long posting lists.
_PARITY_SKETCH_PARTS = 16

# Number of words the greedy alignment looks ahead to resynchronize after a mismatch.
_LOOKAHEAD = 3

# Length of the start, middle and end excerpts that are compared first for long outlines.
_EXCERPT_LENGTH = 32

# Words are encoded as code points starting here, above the surrogate range.
_FIRST_CODE_POINT = 0x10000


def _floor_div(dividend: Column, divisor: int) -> Column:
    return floor(dividend / divisor).cast("int")


def _pieces(lines: DataFrame, words_per_edit: int) -> DataFrame:
    """Explode each line's rarest n-grams (``piece``) with their ``first`` and ``last`` positions.

    ``taken`` is the number of n-grams selected for the line.
    """
    first = array_position("ranks", col("piece")) - 1
    last = size("ranks") - array_position("backwards", col("piece"))
    return (
        with_rarest_ngrams(lines, frequency_table(lines), words_per_edit)
        .withColumns({"backwards": reverse("ranks"), "taken": size("rarest")})
        .withColumn("piece", explode("rarest"))
        .withColumns({"first": first % col("size"), "last": last % col("size")})
        .select("place", "size", "taken", "piece", "first", "last")
    )


def _exclude_matched(df: DataFrame, duplicates: DataFrame) -> DataFrame:
    return df.join(duplicates.hint("shuffle_hash"), "place", "anti")


def _with_parity_sketch(lines: DataFrame, needs_sketch: Column) -> DataFrame:
    """Add a parity sketch (``tally``) where ``needs_sketch`` is true. Each word flips one bit."""

    def filter_bucket(bits_col: str, shift: int, bucket: int) -> Column:
        return F.filter(bits_col, lambda bit: shiftright(bit, shift) == bucket)

    def build_part(idx: int) -> Column:
        def flip_bit(acc: Column, bit: Column) -> Column:
            return acc.bitwiseXOR(
                call_function("shiftleft", lit(1).cast("long"), bit % 64)
            )

        return aggregate(
            filter_bucket(f"bits_{idx // 4}", 6, idx), lit(0).cast("long"), flip_bit
        )

    words = split(when(needs_sketch, col("line")), " ")
    bits = transform(
        words, lambda word: pmod(F.hash(word), lit(64 * _PARITY_SKETCH_PARTS))
    )
    sketch = when(needs_sketch, array(*map(build_part, range(_PARITY_SKETCH_PARTS))))
    # Bucket the bits into groups of four parts first, so that no part has to scan them all.
    bucket_cols = {
        f"bits_{idx}": filter_bucket("bits", 8, idx)
        for idx in range(_PARITY_SKETCH_PARTS // 4)
    }
    bucketed = lines.withColumn("bits", bits).withColumns(bucket_cols)
    return bucketed.withColumn("tally", sketch).drop("bits", *bucket_cols)


def _hamming_distance(sketch: str, other: str) -> Column:
    """Return the Hamming distance between two parity sketches, or 0 if either is null."""
    bit_counts = zip_with(
        sketch, other, lambda left, right: bit_count(left.bitwiseXOR(right))
    )
    return zeroifnull(aggregate(bit_counts, lit(0), lambda acc, x: acc + x))


def _find_shared_ngrams(lines: DataFrame, words_per_edit: int) -> DataFrame:
    """Return the lines that have ``shared`` n-grams, with each n-gram's line count (``holders``).

    ``level`` is a rarity score that grows with the n-grams that set a line apart from similar ones.
    """
    ngrams = settled(_pieces(lines, words_per_edit), "pieces")
    counts = ngrams.groupBy("piece").agg(count("*").alias("holders"))
    shared_ngrams = settled(counts.where("holders > 1"), "shared-pieces")
    rarity = col("taken") - count("*") + F.sum(1 / col("holders"))
    line_ngrams = (
        ngrams.join(shared_ngrams.hint("merge"), "piece")
        .repartition("place")
        .groupBy("place", "size", "taken")
        .agg(
            collect_list(struct("holders", "piece", "first", "last")).alias("shared"),
            floor(2 * log2(rarity)).alias("level"),
        )
        .join(lines.select("place", "line").hint("shuffle_hash"), "place")
    )
    has_frequent_ngram = array_max("shared.holders") > _MAX_EARLIEST_POSTINGS
    return _with_parity_sketch(line_ngrams, has_frequent_ngram).drop("taken", "line")


def _select_representatives(postings: DataFrame, words_per_edit: int) -> DataFrame:
    """Per n-gram and length bucket, keep postings with a lower ``level`` than all earlier ones."""
    length_bucket = _floor_div(col("offer.size"), words_per_edit).alias("length")
    level_window = Window.partitionBy("piece", "length").orderBy("level")
    return (
        postings.groupBy("piece", "holders", "level", length_bucket)
        .agg(F.min("offer").alias("offer"))
        .withColumn("earliest", F.min("offer.place").over(level_window))
        .where("offer.place = earliest")
        .select(*postings.columns)
    )


def _outlines(lines: DataFrame) -> DataFrame:
    """Encode each line as an ``outline`` by hashing every word to one byte.

    The edit distance between two outlines is a lower bound on that between their lines.
    """
    words = split("line", " ")
    chars = transform(words, lambda word: char(pmod(F.hash(word), lit(127)) + 1))
    encoded = lines.select("place", "digest", array_join(chars, "").alias("outline"))
    return encoded.withColumn("size", octet_length("outline"))


def _filter_by_outline_distance(
    pairs: DataFrame, outlines: DataFrame, by_excerpts: bool = False
) -> DataFrame:
    """Keep pairs whose outlines have an edit distance of at most ``edits``.

    This takes quadratic time, so ``by_excerpts`` also accepts long outlines with similar excerpts.
    """

    def extract_excerpts(outline: Column) -> Column:
        middle = shiftright(octet_length(outline), 1)
        return concat(
            *[
                substring(outline, start, _EXCERPT_LENGTH)
                for start in (1, middle, -_EXCERPT_LENGTH)
            ]
        )

    outline_cols = col("outline"), col("earlier_outline")
    is_similar = call_function("levenshtein", *outline_cols, col("edits")) >= 0
    if by_excerpts:
        is_long = octet_length("outline") > 4 * _EXCERPT_LENGTH
        excerpts_match = is_long & (
            levenshtein(*map(extract_excerpts, outline_cols), _EXCERPT_LENGTH // 2) >= 0
        )
        is_similar = when(excerpts_match, True).otherwise(is_similar)
    outlines = outlines.select("place", "outline")
    return (
        pairs.join(outlines.hint("shuffle_hash"), "place")
        .join(
            outlines.toDF("earlier", "earlier_outline").hint("shuffle_hash"), "earlier"
        )
        .where(is_similar)
        .select(*pairs.columns)
    )


def _edit_distance_upper_bound(
    left_col: str, right_col: str, max_edits: Column
) -> Column:
    """Count the edits in a greedy alignment of two word arrays.

    A result within ``max_edits`` is an upper bound on the edit distance, and usually exact. A
    larger result only means that the alignment exceeded the limit.
    """

    def make_state(shift: Column, edits: Column) -> Column:
        return struct(shift.alias("shift"), edits.alias("edits"))

    def advance(state: Column, idx: Column) -> Column:
        shift, edits = state["shift"], state["edits"]
        offsets = range(_LOOKAHEAD + 1)
        left, right = (
            [get(words_col, start + offset if offset else start) for offset in offsets]
            for words_col, start in ((left_col, idx), (right_col, idx + shift))
        )
        substitution = make_state(shift, edits + 1)
        deletion = make_state(shift - 1, edits + 1)
        next_state = when((left[0] == right[0]) | (edits > max_edits), state)
        for i, j in sorted(
            product(offsets, offsets), key=lambda pair: (max(pair), -min(pair))
        )[1:]:
            if i == 0:
                transition = make_state(shift + j, edits + j)
            else:
                transition = deletion if i > j else substitution
            next_state = next_state.when(left[i] == right[j], transition)
        return next_state.otherwise(substitution)

    def finish(state: Column) -> Column:
        return state["edits"] + F.abs(size(left_col) + state["shift"] - size(right_col))

    positions = sequence(lit(0), size(left_col) - 1)
    return aggregate(positions, make_state(lit(0), lit(0)), advance, finish)


def _verify_pairs(pairs: DataFrame, lines: DataFrame) -> DataFrame:
    """Return each ``place`` whose line is within ``edits`` of a paired ``earlier`` line."""

    def encode_words(words_col: str) -> Column:
        def to_code_point(word: Column) -> Column:
            return lpad(
                F.hex(array_position("known", word) + _FIRST_CODE_POINT), 8, "0"
            )

        return decode(
            unhex(array_join(transform(words_col, to_code_point), "")), "UTF-32"
        )

    # Each distinct word of the earlier line gets its own character; all other words share one.
    encoded_lines = encode_words("words"), encode_words("earlier_words")
    distance = call_function("levenshtein", *encoded_lines, col("edits"))
    # The greedy upper bound confirms most pairs, avoiding the quadratic Levenshtein computation.
    needs_exact_distance = _edit_distance_upper_bound(
        "words", "earlier_words", col("edits")
    ) > col("edits")
    vocabulary = when(needs_exact_distance, array_distinct("earlier_words"))
    texts = lines.select("place", col("line").alias("words"))
    return (
        pairs.join(texts.hint("shuffle_hash"), "place")
        .join(texts.toDF("earlier", "earlier_words").hint("shuffle_hash"), "earlier")
        .withColumns({name: split(name, " ") for name in ("words", "earlier_words")})
        .withColumn("known", vocabulary)
        .withColumn("distance", when(isnull("known"), 0).otherwise(distance))
        .groupBy("place")
        .agg(F.max("distance").alias("distance"))
        .where("distance >= 0")
        .select("place")
    )


def _union_verified_duplicates(
    duplicates: DataFrame, pairs: DataFrame, lines: DataFrame
) -> DataFrame:
    """Union ``duplicates`` with the position of the later line in each verified pair."""
    pairs = settled(pairs, "alike-pairs")
    if pairs.isEmpty():
        return duplicates
    return duplicates.union(settled(_verify_pairs(pairs, lines), "long-repeats"))


def _resolve_pair_positions(pairs: DataFrame, outlines: DataFrame) -> DataFrame:
    """Map digest ``pairs`` to the positions of the later (``place``) and ``earlier`` lines."""
    positions = outlines.select("digest", "place")
    return (
        pairs.join(positions.hint("shuffle_hash"), "digest")
        .join(positions.toDF("other", "other_place").hint("shuffle_hash"), "other")
        .select(
            greatest("place", "other_place"), least("place", "other_place"), "edits"
        )
        .toDF("place", "earlier", "edits")
    )


def _meetings(probes: DataFrame, postings: DataFrame, words_per_edit: int) -> DataFrame:
    """Join ``probes`` to earlier ``postings`` by n-gram, filtering on length and n-gram position.

    Parity sketches must also be close: a substitution flips two bits, and any other edit flips one.
    """
    max_edits = _floor_div(least("size", "offer.size"), words_per_edit)
    # Edits before an n-gram shift it; edits after it account for the rest of the length difference.
    length_diff = col("size") - col("offer.size")
    return (
        probes.join(postings.select("piece", "level", "offer").hint("merge"), "piece")
        .where(col("offer.place") < col("place"))
        .where(F.abs(length_diff) <= max_edits)
        .where(2 * (col("first") - col("offer.last")) <= max_edits + length_diff)
        .where(2 * (col("offer.first") - col("last")) <= max_edits - length_diff)
        .where(
            _hamming_distance("tally", "offer.tally") + F.abs(length_diff)
            <= 2 * max_edits
        )
        .select(
            "place",
            col("offer.place").alias("earlier"),
            max_edits.alias("edits"),
            "level",
        )
    )


def _union_hot_key_duplicates(
    duplicates: DataFrame, lines: DataFrame, words_per_edit: int
) -> DataFrame:
    """Union ``duplicates`` with the positions of near duplicates among the hot-key ``lines``.

    ``lines`` must include outlines. A near duplicate is closest to the most typical lines of its
    group (lowest ``level``), and an n-gram's representatives include one as typical as any earlier
    line. Each line is compared with that one first, then with a sample of the postings for each of
    its n-grams, and with the remaining postings only if it is still unmatched.
    """
    spark = lines.sparkSession
    line_ngrams = materialize_with_cleanup(
        spark, lambda: _find_shared_ngrams(lines, words_per_edit), "choices"
    )
    if line_ngrams.isEmpty():
        return duplicates
    posting = struct("place", "size", "first", "last", "tally").alias("offer")
    postings = line_ngrams.select("*", inline("shared")).select(
        "piece", "holders", "level", posting
    )
    representatives = settled(
        _select_representatives(postings, words_per_edit), "leaders"
    )

    def build_probes(ngrams: Column, duplicates: DataFrame) -> DataFrame:
        return _exclude_matched(line_ngrams, duplicates).select(
            "place", "size", "tally", inline(ngrams)
        )

    representative_pairs = (
        _meetings(
            build_probes(array(array_max("shared")), duplicates),
            representatives,
            words_per_edit,
        )
        .groupBy("place")
        .agg(F.min(struct("level", "earlier", "edits")).alias("typical"))
        .select("place", "typical.earlier", "typical.edits")
    )
    # Skip the outline filter: with one pair per line and most matching, it would save no work.
    duplicates = _union_verified_duplicates(duplicates, representative_pairs, lines)
    is_sampled = pmod(xxhash64("offer.place"), "holders") < _MAX_EARLIEST_POSTINGS
    sampled = representatives.union(postings.where(is_sampled))
    remaining = postings.where(~is_sampled)
    for posting_subset, count_threshold in (
        (sampled, 1),
        (remaining, _MAX_EARLIEST_POSTINGS),
    ):
        probes = build_probes(col("shared"), duplicates).where(
            col("holders") > count_threshold
        )
        pairs = (
            _meetings(probes, posting_subset, words_per_edit).drop("level").distinct()
        )
        duplicates = _union_verified_duplicates(
            duplicates, _filter_by_outline_distance(pairs, lines), lines
        )
    return duplicates


def union_long_line_duplicates(
    duplicates: DataFrame, lines: DataFrame, pairs: DataFrame, words_per_edit: int
) -> DataFrame:
    """Union ``duplicates`` with the positions of ``lines`` that nearly duplicate an earlier line.

    ``lines`` holds the distinct members of the segment ``pairs``, with the columns ``place``,
    ``line`` (whitespace-normalized) and ``digest``.
    """
    outlines = settled(_outlines(lines), "outlines")
    hot_key_digests = pairs.where(isnull("other")).select("digest")
    # Handle hot keys first: one comparison confirms a near duplicate, so all its pairs are skipped.
    if not hot_key_digests.isEmpty():
        hot_key_lines = outlines.join(
            hot_key_digests.hint("shuffle_hash"), "digest", "semi"
        )
        hot_key_lines = lines.drop("digest").join(
            hot_key_lines.hint("shuffle_hash"), "place"
        )
        duplicates = _union_hot_key_duplicates(
            duplicates, settled(hot_key_lines, "crowded-lines"), words_per_edit
        )
    pending_pairs = _exclude_matched(
        _resolve_pair_positions(pairs, outlines), duplicates
    )
    return _union_verified_duplicates(
        duplicates,
        _filter_by_outline_distance(pending_pairs, outlines, by_excerpts=True),
        lines,
    )
