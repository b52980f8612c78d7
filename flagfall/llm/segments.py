"""Pair the long lines that may lie within several word edits of each other.

A line that allows ``k`` edits has ``k + 1`` disjoint segments, taken from its two ends in turn. For
some ``i``, number ``i`` from one end is intact and has at most ``i`` edits before it, so a close
line holds it at most ``i`` words away. All lines hash stretches of words at the same offsets from
their ends, chosen so that every such shift brings two of them together. So close lines always
share a key, and about one key for four words is shuffled, once.

A common phrase gives many lines one key too. But it stands anywhere in lines of any length, so
only those of like length that hold a key at like offsets are partners.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    broadcast,
    call_function,
    coalesce,
    col,
    collect_set,
    count_distinct,
    desc,
    explode,
    explode_outer,
    expr,
    floor,
    get,
    greatest,
    inline,
    isnull,
    least,
    lit,
    rand,
    sequence,
    shiftright,
    sort_array,
    split,
    struct,
    when,
    xxhash64,
)

from flagfall.llm.frames import settled

# A line with so many partners under one key is always in a crowd, and is not paired with them.
_MAX_GROUP_LINES = 32

# More rows than this with one key are a crowd, whatever their lengths and offsets.
_LISTED_ROWS = 256

# A task looks for equal keys among about so many.
_KEYS_PER_TASK = 500_000

# The search for another line with the same key ends after about so many copies of the line.
_SEARCHED_COPIES = 256

# So many segments have sparse offsets. Any further ones hash every stretch within their reach.
_SPARSE_SEGMENTS = 64

# At most so many frequent keys are broadcast, each seen at least so often in the sample.
_HOT_KEYS, _HOT_SIGHTINGS = 10_000, 8


def _shingle_width(words_per_edit: int) -> int:
    """The words in a stretch. Three fit into the shortest line that allows two edits."""
    return 2 * words_per_edit // 3


def _extend_difference_cover(inside: range, reach: int, taken: set[int]) -> set[int]:
    """``taken`` and more offsets, so that each shift within ``reach`` leads from one that is
    ``inside`` to another."""
    offsets = taken | {inside[0]}

    def shifts(at: int) -> set[int]:
        onto = {at - own for own in inside if own in offsets}
        return onto | {other - at for other in offsets} if at in inside else onto

    nearby = range(inside[0] - reach, inside[-1] + reach + 1)
    missing = set(range(-reach, reach + 1)).difference(*map(shifts, offsets))
    while missing:
        best = max(nearby, key=lambda at: (len(missing & shifts(at)), at in inside, at))
        offsets.add(best)
        missing -= shifts(best)
    return offsets


def _shingle_offsets(segment: Column, words_per_edit: int) -> Column:
    """How far from their end of the line the stretches begin that a ``segment`` adds."""
    width, table = _shingle_width(words_per_edit), []
    starts, taken = [0, 0], [set(), set()]
    spare_words = [0, 0, 2 * words_per_edit - 3 * width, min(words_per_edit - width, 8)]
    for number in range(_SPARSE_SEGMENTS):
        reach, end = divmod(number, 2)
        inside = range(starts[end], starts[end] + spare_words[min(number, 3)] + 1)
        offsets = _extend_difference_cover(inside, reach, taken[end])
        table.append(f"array({', '.join(map(str, sorted(offsets - taken[end])))})")
        starts[end], taken[end] = inside[-1] + width, offsets

    reach = shiftright(segment, 1)
    beyond = reach - _SPARSE_SEGMENTS // 2
    start = when(segment % 2 == 0, starts[0]).otherwise(starts[1]) + beyond * width
    first_new = when(beyond == 0, -reach).otherwise(greatest(-reach, reach - width))
    sparse = get(expr(f"array({', '.join(table)})"), segment)
    return coalesce(sparse, sequence(start + first_new, start + reach))


def _generate_blocking_keys(lines: DataFrame, words_per_edit: int) -> DataFrame:
    """A row for each ``key`` of each line."""
    width = _shingle_width(words_per_edit)
    size = F.size("words")
    offset = col("offset")
    is_head = col("segment") % 2 == 0
    segments = sequence(lit(0), floor(size / words_per_edit).cast("int"))
    stretch = [get("words", col("start") + step) for step in range(width)]
    # What a generator yields is computed once per line, rather than again for each key.
    once = struct("document", "digest", split("line", " ").alias("words"))
    return (
        lines.select(inline(array(once)))
        .withColumn("segment", explode(segments))
        .withColumn("offset", explode(_shingle_offsets(col("segment"), words_per_edit)))
        .where(offset + width <= size)
        .withColumn("start", when(is_head, offset).otherwise(size - width - offset))
        .withColumns({"key": xxhash64(is_head, *stretch), "size": size})
        .select("document", "digest", "size", "offset", "key")
    )


def _find_shared_keys(
    lines: DataFrame, sample: DataFrame, share: float, words_per_edit: int
) -> DataFrame:
    """The rows of each ``key`` that is hot or that different lines have, and a few others.

    A ``spot`` has the size of the line in its upper half and the offset in the lower.
    """
    sampled = _generate_blocking_keys(sample, words_per_edit)
    tasks = int(sampled.count() / share / _KEYS_PER_TASK)
    tasks = max(tasks, lines.sparkSession.sparkContext.defaultParallelism)
    sightings = sampled.groupBy("key").agg(count_distinct("document"))
    frequent = sightings.toDF("key", "seen").where(col("seen") >= _HOT_SIGHTINGS)
    hot = settled(frequent.orderBy(desc("seen"), "key").limit(_HOT_KEYS), "hot-keys")

    # The rows of a hot key are spread over all tasks, with spot 0 as the mark of a crowd.
    is_hot = col("seen").isNotNull()
    key = when(is_hot, xxhash64("key", "document", "digest")).otherwise(col("key"))
    spot = when(is_hot, 0).otherwise(col("size") * 2**32 + col("offset"))
    keys = (
        _generate_blocking_keys(lines, words_per_edit)
        .join(broadcast(hot), "key", "left")
        .select(key.alias("key"), "digest", spot.alias("spot"))
        .repartition(tasks, "key")
    )
    others = (
        keys.withColumn("ends_search", rand(0) < 1 / _SEARCHED_COPIES)
        .where("spot != 0")
        .where(col("key") == col("own_key").outer())
        .where((col("digest") != col("own_digest").outer()) | col("ends_search"))
    )
    # Both sides read one shuffle. Without the generator, the filter would move below it.
    own = keys.select("key", "digest", explode(array("spot")))
    return (
        own.toDF("own_key", "own_digest", "spot")
        .where((col("spot") == 0) | others.hint("shuffle_hash").exists())
        .toDF(*keys.columns)
    )


def _group_by_blocking_key(keys: DataFrame) -> DataFrame:
    """The ``members`` with each shared key, by size. If they are too many, each stands alone."""
    group = Window.partitionBy("key")
    spot = col("spot")
    is_shared = (F.min("digest").over(group) != F.max("digest").over(group)) | (
        spot == 0
    )
    in_crowd = (F.count("*").over(group) > _LISTED_ROWS) | (spot == 0)
    size = shiftright(spot, 32).alias("size")
    offset = spot.bitwiseAND(2**32 - 1).alias("offset")
    return (
        keys.withColumns(
            {"is_shared": is_shared, "apart": when(in_crowd, col("digest"))}
        )
        .where("is_shared")
        .withColumn("spot", when(isnull("apart"), spot).otherwise(0))
        .groupBy("key", "apart")
        .agg(sort_array(collect_set(struct(size, offset, "digest"))).alias("members"))
        .select("members")
    )


def _candidate_bounds(words_per_edit: int) -> dict[str, Column]:
    """The range of a partner's size and offset, and how many partners are ``too_many``."""

    def quotient(amount: Column, divisor: int) -> Column:
        return call_function("div", amount, lit(divisor))

    size = col("size")
    offset = col("offset")
    width = _shingle_width(words_per_edit)
    edits = quotient(size, words_per_edit)
    reach = quotient(size, 2 * words_per_edit)
    if width > 1:
        # A segment moves by at most one word for each segment before it.
        reach = least(reach, quotient(offset, width - 1))
    return {
        "min_size": size - quotient(size, words_per_edit + 1),
        "max_size": size + edits,
        "min_offset": offset - reach,
        "max_offset": offset + reach,
        # A line costs a row per partner, but only about a row per segment in a crowd.
        "too_many": least(edits + 1, lit(_MAX_GROUP_LINES)),
    }


def _exceeds_candidate_limit(name: str) -> Column:
    """Whether ``too_many`` members on one side of this one are in range, or as many and all."""
    ascending = col(f"{name}s")
    count = col("too_many")
    at = array_position(ascending, col(name)) - 1
    last = F.size(ascending) - 1
    low = col(f"min_{name}")
    high = col(f"max_{name}")
    below, above = (
        get(ascending, index.cast("int")) for index in (at - count, at + count)
    )
    all_are = (get(ascending, 0) >= low) & (get(ascending, last) <= high)
    return (last >= count) & (all_are | (below >= low) | (above <= high))


def find_segment_pairs(
    lines: DataFrame, sample: DataFrame, share: float, words_per_edit: int
) -> DataFrame:
    """Pairs of lines, as the ``digest`` of one and the ``other``, with the ``edits`` allowed.

    Two close lines are a pair, or else both are in a crowd. Each line of a crowd has a row without
    an ``other``. ``lines`` have a ``line`` with single blanks, its ``digest`` and a hash of its
    ``document``. The ``sample``, a ``share`` of them, only tells how to deal the keys out to tasks.
    """
    count = F.size("members")
    in_dense_run = col("in_dense_run")
    in_crowd = (count == 1) | in_dense_run & (
        (count > _MAX_GROUP_LINES) | _exceeds_candidate_limit("offset")
    )
    first = greatest(array_position("sizes", col("size")) - col("too_many"), lit(1))
    nearest = F.slice("members", first.cast("int"), (2 * col("too_many")).cast("int"))
    met = when(in_crowd, None).when(in_dense_run, col("members")).otherwise(nearest)
    digest, other = col("digest"), col("other")
    is_partner = (
        other["size"].between(col("min_size"), col("max_size"))
        & other["offset"].between(col("min_offset"), col("max_offset"))
        & (other["digest"] != digest)
    )
    edits = floor(least("size", other["size"]) / words_per_edit).cast("int")
    pair = greatest(digest, other["digest"]), edits
    return (
        _group_by_blocking_key(_find_shared_keys(lines, sample, share, words_per_edit))
        .withColumn("sizes", col("members.size"))
        .withColumn("offsets", sort_array("members.offset"))
        .select("*", inline("members"))
        .withColumns(_candidate_bounds(words_per_edit))
        .withColumn("in_dense_run", _exceeds_candidate_limit("size"))
        .withColumn("other", explode_outer(met))
        .where(other.isNull() | is_partner)
        .select(
            least(digest, other["digest"]),
            *[when(other.isNotNull(), it) for it in pair],
        )
        .toDF("digest", "other", "edits")
        .distinct()
    )
