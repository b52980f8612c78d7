"""Test skew handling: no task may get most of the rows, even if a third duplicate one trip."""

import pytest
from pyspark.sql.functions import (
    col,
    expr,
    lit,
    make_dt_interval,
    rand,
    spark_partition_id,
    when,
)

from flagfall.functions.times import pickup_date
from flagfall.operators import lookups, regroup
from flagfall.plans.bronze_upkeep import replace_slices
from flagfall.plans.facts import overwrite_fact
from flagfall.plans.ingest import ingest_files
from flagfall.plans.silver import deduplicate_trips, overwrite_silver
from flagfall.plans.warehouse import build, extend
from flagfall.schemas import BRONZE, ZONE_LOOKUP
from flagfall.sources import tables
from flagfall.sources.tables import Table
from flagfall.streaming.jobs import build_stream_job
from flagfall.streaming.runner import run_available_now, read_file_stream
from tests.support import (
    make_arrow_table,
    column,
    make_df,
    to_parquet_bytes,
    get_physical_plan,
    put_objects,
    setting,
    make_trip,
    to_tuples,
)

NUM_ROWS = 60_000


@pytest.fixture(autouse=True)
def scaled_down(spark, monkeypatch):
    """Lower the partition size thresholds so a few thousand rows behave like a few million."""
    monkeypatch.setattr(regroup, "BUCKET_ROWS", 1000)
    with setting(spark, "spark.sql.adaptive.coalescePartitions.minPartitionSize", "1k"):
        yield


def make_skewed_trips(spark, is_duplicate, days: int = 50):
    """Generate trips over `days` days, where rows matching `is_duplicate` repeat the first trip."""
    trip_index = when(is_duplicate, 0).otherwise(col("id"))
    day_offset = make_dt_interval(days=(trip_index % days).cast("int"))
    values = {
        field.name: lit(str(make_trip()[field.name])).try_cast(field.dataType)
        for field in BRONZE
    }
    values |= {
        name: values[name] + day_offset
        for name in ("pickup_datetime", "dropoff_datetime")
    }
    return (
        spark.range(NUM_ROWS, numPartitions=8)
        .withColumns(values | {"vendor_id": trip_index})
        .drop("id")
    )


def rows_per_task(df) -> list[int]:
    return column(
        df.withColumn("task", spark_partition_id()).groupBy("task").count(), "count"
    )


@pytest.fixture
def large_day(spark, monkeypatch):
    """Yield a day of trips that fits one bucket by row count but exceeds a task's target bytes."""
    monkeypatch.setattr(regroup, "BUCKET_ROWS", NUM_ROWS)
    with setting(spark, "spark.sql.adaptive.advisoryPartitionSizeInBytes", "32k"):
        yield make_skewed_trips(spark, lit(False), days=1)


def assert_rows_split_across_files(table: Table) -> None:
    rows_per_file = column(table.files(), "row_count")
    assert sum(rows_per_file) == NUM_ROWS and max(rows_per_file) <= NUM_ROWS / 4


def test_bronze_loads_split_large_partition(large_day, bronze):
    bronze.append(large_day)
    assert_rows_split_across_files(bronze)
    replace_slices(bronze, large_day)
    assert_rows_split_across_files(bronze)


def test_fact_overwrite_splits_large_partition(large_day, warehouse):
    overwrite_fact(warehouse.table("fct_trip"), large_day)
    assert_rows_split_across_files(warehouse.table("fct_trip"))


def test_incremental_load_splits_large_partition(spark, large_day, warehouse):
    build(warehouse, make_df(spark, []), make_df(spark, [], ZONE_LOOKUP))
    extend(warehouse, large_day, "delivery")
    for name in ("sl_trip_data", "fct_trip"):
        assert_rows_split_across_files(warehouse.table(name))


@pytest.mark.parametrize(
    ("job", "table"), [("silver", "sl_trip_data"), ("gold", "fct_trip")]
)
def test_streams_split_large_partition(large_day, here, warehouse, job, table):
    large_day.write.parquet((here / "inbox").path)
    run_available_now(
        build_stream_job(job, read_file_stream(here / "inbox", BRONZE), warehouse)
    )
    assert_rows_split_across_files(warehouse.table(table))


@pytest.mark.parametrize("copies", ["id % 3 = 0", f"id < {NUM_ROWS // 3}"])
def test_duplicates_are_split_across_files_while_other_partitions_keep_one(
    spark, warehouse, copies
):
    silver = warehouse.table("sl_trip_data")
    overwrite_silver(silver, make_skewed_trips(spark, expr(copies)))
    files_df = silver.files()
    assert sum(column(files_df, "row_count")) == NUM_ROWS
    assert max(column(files_df, "row_count")) < NUM_ROWS / 8
    assert column(files_df.groupBy("pickup_date").count(), "count")[:-1] == [1] * 49


def test_repartitioning_is_deterministic_across_task_retries(spark):
    def get_partition_assignments(seed: int) -> list[tuple]:
        reordered_df = make_skewed_trips(
            spark, expr("id % 3 = 0")
        ).sortWithinPartitions(rand(seed))
        repartitioned_df = regroup.regrouped(reordered_df, pickup_date())
        return sorted(
            to_tuples(repartitioned_df.select(spark_partition_id(), "vendor_id"))
        )

    with setting(spark, "spark.sql.adaptive.coalescePartitions.enabled", "false"):
        assert get_partition_assignments(1) == get_partition_assignments(2)


def test_read_by_day_shuffles_only_when_duplicates_cause_skew(spark, bronze):
    bronze.overwrite(make_skewed_trips(spark, lit(False)))
    assert "Exchange" not in get_physical_plan(bronze.read_by_day())

    bronze.overwrite(
        make_skewed_trips(spark, expr("id % 9 > 0")), regroup.RepartitionMode.BY_BYTES
    )
    assert max(rows_per_task(bronze.read())) > NUM_ROWS * 0.8
    assert max(rows_per_task(bronze.read_by_day())) < NUM_ROWS * 0.3


def test_ingest_splits_landing_file_of_duplicates(landing, bronze):
    put_objects(
        landing,
        {
            "yellow_tripdata_2024-01.parquet": to_parquet_bytes(
                make_arrow_table([make_trip()] * NUM_ROWS)
            )
        },
    )
    ingest_files(landing, "*", bronze)
    assert_rows_split_across_files(bronze)


def test_append_respects_max_rows_per_file(spark, bronze, monkeypatch):
    monkeypatch.setattr(tables, "MAX_FILE_ROWS", 25_000)
    bronze.append(make_skewed_trips(spark, lit(True)), regroup.RepartitionMode.BY_BYTES)
    assert column(bronze.files(), "row_count") == [10_000, 25_000, 25_000]


def test_deduplication_drops_duplicates_before_shuffle(spark):
    deduplicated_df = deduplicate_trips(make_skewed_trips(spark, expr("id % 3 = 0")))
    before_shuffle = get_physical_plan(deduplicated_df).partition("Exchange")[2]
    assert "WindowGroupLimit" in before_shuffle and "md5" not in before_shuffle
    assert deduplicated_df.count() == NUM_ROWS * 2 // 3 + 1


@pytest.mark.parametrize(
    ("limit", "join"), [(2, "BroadcastHashJoin"), (1, "SortMergeJoin")]
)
def test_lookup_join_distributes_hot_key_with_or_without_broadcast(
    spark, monkeypatch, limit, join
):
    monkeypatch.setattr(lookups, "MAX_BROADCAST_ROWS", limit)
    skewed_df = spark.range(NUM_ROWS, numPartitions=8).withColumn(
        "code", expr("if(id < 10, id, 1)")
    )
    lookup_df = spark.range(2).toDF("known")
    joined_df = lookups.join_lookup(
        skewed_df, lookup_df, 2, col("code") == col("known"), col("id")
    )
    assert (
        join in get_physical_plan(joined_df)
        and max(rows_per_task(joined_df)) < NUM_ROWS / 3
    )
    assert dict(to_tuples(joined_df.groupBy("known").count())) == {
        0: 1,
        1: NUM_ROWS - 9,
        None: 8,
    }
