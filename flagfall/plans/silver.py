"""The silver layer: valid trips with default codes, a duration and a surrogate key."""

from collections.abc import Sequence
from dataclasses import replace

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, desc, row_number, struct

from flagfall.functions.keys import trip_id, trip_key_parts
from flagfall.functions.rules import is_trip
from flagfall.functions.times import pickup_date, trip_minutes
from flagfall.operators.lookups import MAX_BROADCAST_ROWS
from flagfall.operators.regroup import RepartitionMode, regrouped
from flagfall.schemas import LONG, SILVER, TRIP_NATURAL_KEY, extend_schema
from flagfall.session import run_concurrently
from flagfall.sources.scratch import persisted, scratch_scope, materialize
from flagfall.sources.tables import SILVER_LAYOUT, Table

# Default values for codes that the meter did not record.
DEFAULT_CODES = {"rate_code_id": 99, "payment_type": 0}

BATCH_COLUMNS = ("year", "month")

# Layout for a silver table maintained by upserts: each row also records its source batch.
MERGED_SILVER_LAYOUT = replace(
    SILVER_LAYOUT, schema=extend_schema(SILVER, year=LONG, month=LONG)
)


def silver_trips(bronze: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Convert valid bronze rows to the silver schema, followed by the bronze columns in ``keep``.

    Duplicates are kept, so ``trip_id`` may not be unique. Supports batch and streaming DataFrames.
    """
    return (
        bronze.where(is_trip())
        .fillna(DEFAULT_CODES)
        .withColumns({"trip_id": trip_id(), "trip_duration_minutes": trip_minutes()})
        .select(*SILVER.names, *keep)
    )


def repartition_valid_trips(bronze: DataFrame) -> DataFrame:
    """Filter bronze to valid trips and repartition them for downstream writes by pickup date.

    Shuffling before adding the trip id halves the shuffle size, as hashes do not compress.
    """
    return regrouped(bronze.where(is_trip()), pickup_date())


def overwrite_silver(silver: Table, bronze: DataFrame) -> None:
    """Overwrite the silver table with the trips derived from ``bronze``."""
    silver.overwrite(
        silver_trips(repartition_valid_trips(bronze)), RepartitionMode.NEVER
    )


def deduplicate_trips(bronze: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Apply :func:`silver_trips` and deduplicate the result by trip id.

    Keeps the first row when sorting all columns descending, an arbitrary but deterministic choice.
    Spark keeps only the top row per key before the shuffle, so heavily duplicated trips cause no
    skew. Trip ids are computed only for the retained rows.
    """
    trips_df = silver_trips(bronze, keep).drop("trip_id")
    # The leading hash does not change the groups, but resolves most sort comparisons on the first key.
    trip_window = Window.partitionBy(F.hash(*trip_key_parts()), *trip_key_parts())
    rank = row_number().over(trip_window.orderBy(*map(desc, trips_df.columns)))
    deduplicated_df = trips_df.withColumn("rank", rank).where("rank = 1")
    return deduplicated_df.select(trip_id().alias("trip_id"), *trips_df.columns)


def _trip_key() -> Column:
    """Return a join key equivalent to the trip id that needs no hashing and compresses well."""
    return struct(
        *[part.alias(name) for part, name in zip(trip_key_parts(), TRIP_NATURAL_KEY)]
    )


def find_existing_trips(silver: Table, trips_df: DataFrame) -> DataFrame:
    """Return the ``trip_key`` and pickup time of the trips in ``trips_df`` that exist in silver.

    Trips should already be deduplicated. All versions of a trip share a pickup day and zone, so
    only matching days and zones are read. Trips with no matching silver partition are not shuffled.
    """
    join_key = _trip_key().alias("trip_key")
    candidates_df = trips_df.where(silver.falls_into(silver.partitions()))
    existing_df = (
        silver.read_around(candidates_df)
        .select(join_key)
        .join(candidates_df.select(join_key), "trip_key")
    )
    return existing_df.select("trip_key", "trip_key.pickup_datetime")


def exclude_existing_trips(trips_df: DataFrame, existing_df: DataFrame) -> DataFrame:
    """Return the trips in ``trips_df`` that are not in ``existing_df``.

    ``existing_df`` should be a persisted or materialized result of :func:`find_existing_trips`.
    """
    keys_df = existing_df.select("trip_key")
    if existing_df.count() <= MAX_BROADCAST_ROWS:
        keys_df = broadcast(keys_df)
    return trips_df.join(keys_df, _trip_key() == col("trip_key"), "left_anti")


def repartition_and_add_trip_ids(trips_df: DataFrame) -> DataFrame:
    """Repartition deduplicated silver rows by pickup date, adding ``trip_id`` after the shuffle."""
    return regrouped(trips_df, pickup_date(), RepartitionMode.BY_BYTES).withColumn(
        "trip_id", trip_id()
    )


@scratch_scope()
def merge_batch(silver: Table, bronze_batch: DataFrame) -> None:
    """Upsert one batch by ``trip_id``. The operation is idempotent.

    Only partitions with updated trips are rewritten, without shuffling their unchanged rows. Other
    partitions just have a file appended, so a few late-arriving trips do not force a rewrite of
    every older partition they belong to.
    """
    silver.recover()
    with persisted(
        deduplicate_trips(bronze_batch, keep=BATCH_COLUMNS).drop("trip_id")
    ) as batch_df:
        matched_df = materialize(find_existing_trips(silver, batch_df), "amended-trips")
        matched_partitions = silver.partitions_of(matched_df)
        in_matched_partition = silver.falls_into(matched_partitions)
        upserts_df = repartition_and_add_trip_ids(batch_df.where(in_matched_partition))
        unchanged_df = exclude_existing_trips(
            silver.read_partitions(matched_partitions), matched_df
        )
        run_concurrently(
            silver.spark,
            lambda: silver.replace_partitions(
                unchanged_df.unionByName(upserts_df), RepartitionMode.NEVER
            ),
            lambda: silver.append(
                repartition_and_add_trip_ids(batch_df.where(~in_matched_partition)),
                RepartitionMode.NEVER,
            ),
        )


def merge_months(silver: Table, bronze: DataFrame) -> None:
    """Upsert each month of ``bronze`` in ascending order, so that later updates take precedence."""
    for year, month in sorted(bronze.select(*BATCH_COLUMNS).distinct().collect()):
        merge_batch(
            silver, bronze.where((col("year") == year) & (col("month") == month))
        )
