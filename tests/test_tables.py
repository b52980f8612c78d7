"""Test table storage layouts and which files each write operation modifies."""

import re
from datetime import date, datetime
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit

from flagfall.operators.regroup import RepartitionMode
from flagfall.plans import facts, silver
from flagfall.plans.bronze_upkeep import deduplicate_bronze, replace_slices
from flagfall.schemas import BRONZE, SLICE_COLUMNS
from flagfall.sources.scratch import (
    CHECKPOINT_DIR_KEY,
    create_scratch_folder,
    materialize,
)
from flagfall.sources.tables import FACT_LAYOUT, TableLayout, Table, IncompleteSwapError
from tests.support import (
    NAN,
    assert_same_rows,
    column,
    list_data_files,
    make_df,
    get_physical_plan,
    setting,
    stopping_before,
    make_trip,
    to_tuples,
)


def get_partition_dates(files) -> set[str]:
    return {name.split("/")[0].removeprefix("pickup_date=") for name in files}


def get_changed_partitions(files_before: dict[str, int], table: Table) -> set[str]:
    return get_partition_dates(
        name for name, _ in files_before.items() ^ list_data_files(table).items()
    )


def test_rows_are_partitioned_by_date_and_sorted_within_partitions(spark, bronze):
    rows = [
        make_trip(taxi_type=taxi_type, month=month)
        for month in (2, 1)
        for taxi_type in ("yellow", "green")
    ]
    rows += [
        make_trip(None),
        make_trip("1969-12-31 23:59"),
        make_trip("0001-01-01"),
        make_trip("1582-10-10"),
    ]
    bronze.append(make_df(spark, rows))
    assert_same_rows(bronze.read(), rows)
    (file,) = Path(bronze.location.path, "pickup_date=2024-01-10").glob("*.parquet")
    sort_keys = to_tuples(pq.ParquetFile(file).read(list(SLICE_COLUMNS)))
    assert sort_keys == sorted(sort_keys) and len(sort_keys) == 4


def test_append_rejects_schema_mismatch(spark, bronze):
    with pytest.raises(ValueError, match=r"missing \[\('year', 'bigint'\)\]"):
        bronze.append(make_df(spark, [make_trip()]).withColumn("year", lit("2024")))
    assert not bronze.exists()


def test_append_once_is_idempotent_per_token(spark, bronze):
    for token in ("a", "a", "b"):
        bronze.append_once(make_df(spark, [make_trip()]), token)
    assert bronze.read().count() == 2


def test_read_partitions_lists_only_requested_partitions(spark, bronze):
    bronze.append(
        make_df(
            spark, [make_trip("2024-01-01"), make_trip("2024-01-02"), make_trip(None)]
        )
    )
    (file,) = bronze.read_partitions(["2024-01-02", "2024-01-03"]).inputFiles()
    assert "pickup_date=2024-01-02" in file


def test_replace_slices_preserves_other_slices(spark, bronze):
    retained = [
        make_trip("2024-01-01", taxi_type="green"),
        make_trip("2024-01-03", month=2),
        make_trip(None, month=2),
    ]
    bronze.append(
        make_df(
            spark,
            [
                *retained,
                make_trip("2024-01-01"),
                make_trip("2024-01-02"),
                make_trip(None),
            ],
        )
    )
    files_before = list_data_files(bronze)
    replacement = [make_trip("2024-01-04"), make_trip("2024-01-04")]
    for _ in range(2):
        replace_slices(bronze, make_df(spark, replacement))
        assert_same_rows(bronze.read(), retained + replacement)
    assert "2024-01-03" not in get_changed_partitions(files_before, bronze)


def test_deduplication_rewrites_only_partitions_with_duplicates(spark, bronze):
    unique_trips = [
        make_trip("2024-01-01"),
        make_trip("2024-01-02"),
        make_trip("2024-01-02", month=2),
    ]
    unique_trips.append(make_trip(None, extra=NAN))
    bronze.append(
        make_df(
            spark,
            [*unique_trips, make_trip("2024-01-02", extra=-0.0), unique_trips[-1]],
        )
    )
    files_before = list_data_files(bronze)
    assert column(deduplicate_bronze(bronze), "copies") == [1, 1, 2, 2]
    assert_same_rows(bronze.read(), unique_trips)
    assert "2024-01-01" not in get_changed_partitions(files_before, bronze)

    files_after = list_data_files(bronze)
    deduplicate_bronze(bronze)
    assert list_data_files(bronze) == files_after


def test_merge_rewrites_only_partitions_with_updated_trips(spark, here):
    table = Table(here / "silver", silver.MERGED_SILVER_LAYOUT)
    silver.merge_batch(
        table, make_df(spark, [make_trip(f"2024-01-0{day}") for day in (1, 2, 3)])
    )
    files_before = list_data_files(table)
    updated = make_trip("2024-01-01", passenger_count=4, month=2)
    late = make_trip("2024-01-02", vendor_id=2, month=2)
    invalid = make_trip("2024-01-03", passenger_count=0)
    superseded = updated | {"passenger_count": 3}
    silver.merge_batch(table, make_df(spark, [updated, superseded, late, invalid]))
    assert column(table, "passenger_count") == [1, 1, 1, 4]
    assert get_changed_partitions(files_before, table) == {"2024-01-01", "2024-01-02"}
    assert get_partition_dates(files_before.keys() - list_data_files(table).keys()) == {
        "2024-01-01"
    }

    merged_rows = to_tuples(table.read())
    silver.merge_batch(table, make_df(spark, [updated, late]))
    assert_same_rows(table.read(), merged_rows)


def test_fact_append_leaves_other_partitions_unchanged(spark, here):
    fact = Table(here / "fact", FACT_LAYOUT)
    existing_trips = [make_trip("2024-01-01"), make_trip("2024-01-02")]
    new_trips = [
        make_trip("2024-01-02", month=3),
        make_trip("2024-03-01"),
        make_trip("2024-01-01", fare_amount=-1.0),
    ]
    facts.append_to_fact(fact, make_df(spark, existing_trips))
    files_before = list_data_files(fact)
    facts.append_to_fact(fact, make_df(spark, new_trips))
    assert get_changed_partitions(files_before, fact) == {"2024-01-02", "2024-03-01"}
    assert_same_rows(
        fact.read(), facts.fact_from_bronze(make_df(spark, existing_trips + new_trips))
    )


def test_compaction_skips_partitions_dominated_by_large_files(spark, bronze):
    large_batch = [make_trip("2024-01-01", vendor_id=i**3) for i in range(20_000)]
    small_batch = [make_trip("2024-01-01"), make_trip("2024-01-02")]
    for rows in ([*large_batch, make_trip("2024-01-03")], small_batch, small_batch):
        bronze.append(make_df(spark, rows))
    assert bronze.compact(small_file_bytes=20_000) == {"2024-01-02"}
    partition_stats_df = (
        bronze.files().groupBy("pickup_date").agg(count("*"), F.sum("row_count"))
    )
    assert_same_rows(
        partition_stats_df,
        [
            (date(2024, 1, 1), 3, 20_002),
            (date(2024, 1, 2), 1, 2),
            (date(2024, 1, 3), 1, 1),
        ],
    )


def test_large_partition_is_compacted_into_one_file_only_once(spark, bronze):
    for _ in range(2):
        bronze.append(make_df(spark, [make_trip()] * 60_000))
    assert bronze.compact() == {"2024-01-10"}
    assert (
        column(bronze.files(), "row_count") == [120_000] and bronze.compact() == set()
    )


def test_compacts_unpartitioned_table(spark, here):
    table = Table(here / "plain", TableLayout(BRONZE))
    for vendor_id in range(3):
        table.append(make_df(spark, [make_trip(vendor_id=vendor_id)]))
    assert len(table.compact()) == 3 and table.compact() == set()
    assert column(table.files(), "row_count") == [3] and column(table, "vendor_id") == [
        0,
        1,
        2,
    ]


@pytest.mark.parametrize(
    ("replace", "last_step"),
    [
        (Table.overwrite, "/bronze"),
        (Table.replace_partitions, "/bronze/pickup_date=2024-01-02"),
    ],
)
def test_interrupted_swap_recovers_without_data_loss(
    spark, bronze, monkeypatch, replace, last_step
):
    bronze.append(make_df(spark, [make_trip(f"2024-01-0{day}") for day in (1, 2, 3)]))
    with stopping_before(monkeypatch, last_step):
        replace(bronze, bronze.read().withColumn("vendor_id", col("vendor_id") + 1))
    with pytest.raises(IncompleteSwapError):
        bronze.read_or_empty()
    bronze.append(make_df(spark, [make_trip(vendor_id=9)]))
    assert column(bronze, "vendor_id") == [2, 2, 2, 9]


def test_pickup_range_read_prunes_partitions(spark, bronze):
    times = ["01 23:00", "02 05:59", "02 06:00", "03 23:59", "04 00:00"]
    bronze.append(
        make_df(
            spark, [make_trip(None), *[make_trip(f"2024-01-{time}") for time in times]]
        )
    )
    actual_df = bronze.read_pickups(datetime(2024, 1, 2, 6), datetime(2024, 1, 4))
    assert_same_rows(
        actual_df, [make_trip("2024-01-02 06:00"), make_trip("2024-01-03 23:59")]
    )
    assert len(actual_df.inputFiles()) == 2


def test_deduplication_stages_only_affected_partitions(spark, bronze):
    bronze.append(
        make_df(spark, [make_trip(f"2024-01-0{day}") for day in (1, 2, 2, 3)])
    )
    staged_files = [
        path
        for path in deduplicate_bronze(bronze).inputFiles()
        if "distinct-rows" in path
    ]
    assert column(spark.read.parquet(*staged_files), "copies") == [2]


def test_merge_pushes_down_batch_filters_and_does_not_shuffle_retained_rows(
    spark, here, monkeypatch
):
    table = Table(here / "silver", silver.MERGED_SILVER_LAYOUT)
    replace_calls = []
    silver.merge_batch(
        table,
        make_df(
            spark, [make_trip(pickup_location_id=zone) for zone in (1, 2, 3, None)]
        ),
    )
    batch_df = make_df(
        spark, [make_trip(pickup_location_id=2), make_trip(pickup_location_id=None)]
    )
    assert_same_rows(
        table.read_around(batch_df).select("pickup_location_id"), [(2,), (None,)]
    )
    assert re.search(
        r"PushedFilters: \[[^]]*pickup_location_id",
        get_physical_plan(table.read_around(batch_df)),
    )

    monkeypatch.setattr(
        Table, "replace_partitions", lambda _, *args: replace_calls.append(args)
    )
    silver.merge_batch(table, batch_df)
    ((replacement_df, mode),) = replace_calls
    assert (
        mode is RepartitionMode.NEVER
        and "Exchange" not in get_physical_plan(replacement_df).partition("FileScan")[0]
    )


def test_scratch_tables_are_written_to_checkpoint_dir(spark, tmp_path):
    with setting(spark, "spark.sql.legacy.setCommandRejectsSparkCoreConfs", "false"):
        with setting(spark, CHECKPOINT_DIR_KEY, str(tmp_path)):
            materialized_df = materialize(spark.range(3, numPartitions=1), "numbers")
            assert create_scratch_folder(spark, "a") != create_scratch_folder(
                spark, "a"
            )
    assert column(materialized_df, "id") == [0, 1, 2]
    assert str(tmp_path) in materialized_df.inputFiles()[0]
