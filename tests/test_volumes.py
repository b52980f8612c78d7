"""Tests for shuffle volume, storage size and rows per task."""

import pyarrow as pa
import pytest
from pyspark.sql.functions import (
    collect_list,
    expr,
    lit,
    make_dt_interval,
    spark_partition_id,
)

from flagfall.catalog import QUERIES
from flagfall.operators import regroup, sizing
from flagfall.plans import bronze_upkeep, facts, silver
from flagfall.plans.warehouse import build, extend
from flagfall.schemas import BRONZE, ZONE_LOOKUP
from flagfall.sources import landing, tables
from flagfall.streaming import runner
from flagfall.streaming.jobs import build_stream_job
from tests.support import (
    assert_same_table,
    column,
    make_df,
    to_parquet_bytes,
    get_physical_plan,
    setting,
    run_named_statement,
    make_trip,
)

NUM_ROWS = 24_000


def make_numbered_trips(spark, id_expr: str = "id", days: int = 2):
    """Generate trips spread over ``days`` days. Rows with the same ``id_expr`` value are duplicates."""
    day_offset = make_dt_interval(days=(expr(id_expr) % days).cast("int"))
    columns = {
        field.name: lit(str(make_trip()[field.name])).try_cast(field.dataType)
        for field in BRONZE
    }
    columns |= {
        name: columns[name] + day_offset
        for name in ("pickup_datetime", "dropoff_datetime")
    }
    df = spark.range(NUM_ROWS, numPartitions=2)
    return df.withColumns(columns | {"vendor_id": expr(id_expr)}).drop("id")


def max_rows_per_task(df) -> int:
    partition_ids_df = df.select(spark_partition_id().alias("task"))
    return max(column(partition_ids_df.groupBy("task").count(), "count"))


@pytest.fixture
def write_plans(monkeypatch) -> list[str]:
    """Capture the physical plan of each write to a date-partitioned table."""
    plans, original_regrouped = [], tables.regrouped

    def regrouped_spy(*args):
        df = original_regrouped(*args)
        plans.append(get_physical_plan(df))
        return df

    monkeypatch.setattr(tables, "regrouped", regrouped_spy)
    return plans


def shuffles_trip_ids(plan: str) -> bool:
    return "md5" in plan.partition("Exchange hashpartitioning")[2]


def test_restatement_comparison_shuffles_trip_ids_once(spark, awkward_dir):
    comparison_df = QUERIES["restate_reissued_months"](spark, awkward_dir)
    with setting(spark, "spark.sql.autoBroadcastJoinThreshold", "-1"):
        assert (
            get_physical_plan(comparison_df).count("Exchange hashpartitioning(trip_id")
            == 1
        )


def test_trip_id_storage_is_close_to_16_bytes_per_row(spark, warehouse):
    fact_table = warehouse.table("fct_trip")
    facts.overwrite_fact(fact_table, make_numbered_trips(spark))
    assert sum(column(fact_table.files(), "size")) < 21 * NUM_ROWS


def test_inspect_mode_limits_buffered_file_results():
    files = pa.record_batch(
        {"content": [to_parquet_bytes({"fare_amount": [1.0, 2.0]})] * 1000}
    )
    batches = list(
        landing._build_decoder(landing.BATCH_ROWS, inspect=True).read_objects(
            iter([files])
        )
    )
    assert max(map(len, batches)) < 200
    assert pa.concat_batches(batches)["stands_for"].to_pylist() == [2] * 1000


def test_merge_adds_trip_ids_after_last_shuffle(spark, here, write_plans):
    table = tables.Table(here / "silver", silver.MERGED_SILVER_LAYOUT)
    rows = [
        make_trip(),
        make_trip(vendor_id=None),
        make_trip(vendor_id=None, total_amount=12.001, month=2),
    ]
    silver.merge_months(table, make_df(spark, rows).repartition(2))
    assert column(table, "month") == [1, 2]
    assert write_plans and not any(map(shuffles_trip_ids, write_plans))


def test_streaming_adds_trip_ids_after_last_shuffle(
    spark, here, warehouse, write_plans
):
    make_df(spark, [make_trip(), make_trip(), make_trip(vendor_id=2)]).write.parquet(
        (here / "inbox").path
    )
    runner.run_available_now(
        build_stream_job(
            "silver", runner.read_file_stream(here / "inbox", BRONZE), warehouse
        )
    )
    assert column(warehouse.table("sl_trip_data"), "vendor_id") == [1, 2]
    assert write_plans and not any(map(shuffles_trip_ids, write_plans))


def test_duplicate_counting_limits_rows_per_task(spark, bronze, monkeypatch):
    bronze.append(make_numbered_trips(spark, "if(id % 3 = 0, 0, id)"))
    monkeypatch.setattr(sizing, "TASK_ROWS", 300)
    counts_df = bronze_upkeep.count_copies(bronze.read())
    assert column(counts_df, "copies") == [1] * (NUM_ROWS * 2 // 3) + [NUM_ROWS // 3]
    assert max_rows_per_task(counts_df) < 400


def test_finding_partitions_with_duplicates_limits_rows_per_task(
    spark, bronze, monkeypatch
):
    max_task_sizes = []
    original_partitions_of = tables.Table.partitions_of

    def partitions_of_spy(table, df):
        max_task_sizes.append(max_rows_per_task(df))
        return original_partitions_of(table, df)

    bronze.append(make_numbered_trips(spark, "id div 2"))
    monkeypatch.setattr(sizing, "TASK_ROWS", 300)
    monkeypatch.setattr(tables.Table, "partitions_of", partitions_of_spy)
    assert column(bronze_upkeep.deduplicate_bronze(bronze), "copies") == [2] * (
        NUM_ROWS // 2
    )
    assert max(max_task_sizes) < 300


def test_stream_gold_trips_repartitions_for_metrics_join(
    spark, awkward_dir, monkeypatch
):
    expected = run_named_statement(awkward_dir, "stream_gold_trips")
    num_tasks = 2 * spark.sparkContext.defaultParallelism
    monkeypatch.setattr(sizing, "TASK_ROWS", max(len(expected) // num_tasks, 1))
    trips_df = QUERIES["stream_gold_trips"](spark, awkward_dir)
    assert "REPARTITION_BY_NUM" in get_physical_plan(trips_df)
    assert_same_table(trips_df, expected)


def get_backfill_vendor_ids(df, base_location) -> list[list[list[int]]]:
    """Backfill ``df`` and return its vendor IDs grouped by micro-batch, then by file."""
    batches = []

    def record_batch(batch_df, _token):
        batches.append(
            column(batch_df.groupBy("file").agg(collect_list("id").alias("ids")), "ids")
        )

    def build_job(streams, checkpoint):
        stream_df = (
            streams["trips"]
            .select("vendor_id", "_metadata.file_path")
            .toDF("id", "file")
        )
        return runner.batch_sink(stream_df, record_batch, checkpoint)

    df.write.parquet((base_location / "trips").path)
    runner.backfill({"trips": (base_location / "trips", BRONZE)}, build_job)
    return batches


def test_backfill_delivers_each_row_once_without_sorting(spark, here, monkeypatch):
    writer_cls = type(spark.range(0).write)
    option_names = []
    original_parquet = writer_cls.parquet

    def parquet_spy(self, path, **kwargs):
        option_names.extend(kwargs)
        original_parquet(self, path, **kwargs)

    monkeypatch.setattr(writer_cls, "parquet", parquet_spy)
    batches = get_backfill_vendor_ids(make_numbered_trips(spark), here)
    assert len(batches) == runner.BACKFILL_DELIVERIES
    assert sorted(
        vendor_id for files in batches for ids in files for vendor_id in ids
    ) == list(range(NUM_ROWS))
    # A partitioned write forces each task to sort all of its input rows.
    assert "partitionBy" not in option_names


def test_backfill_limits_rows_per_file(spark, here, monkeypatch):
    monkeypatch.setattr(runner, "DELIVERY_FILE_ROWS", 1000)
    batches = get_backfill_vendor_ids(make_numbered_trips(spark), here)
    assert [list(map(len, files)) for files in batches] == [[1000] * 8] * 3


def test_extend_stages_new_trips_compactly(spark, warehouse, shared, monkeypatch):
    staged_bytes = []
    original_append_once = tables.Table.append_once

    def append_once_spy(*args):
        staged_bytes.append(
            sum(file.stat().st_size for file in shared.rglob("*.parquet"))
        )
        original_append_once(*args)

    build(warehouse, make_df(spark, []), make_df(spark, [], ZONE_LOOKUP))
    monkeypatch.setattr(tables.Table, "append_once", append_once_spy)
    extend(warehouse, make_numbered_trips(spark), "delivery")
    assert warehouse.table("fct_trip").read().count() == NUM_ROWS
    assert 0 < max(staged_bytes) < 21 * NUM_ROWS


def test_read_by_day_assigns_about_one_bucket_per_task(spark, bronze, monkeypatch):
    bronze.append(make_numbered_trips(spark, days=96))
    monkeypatch.setattr(regroup, "BUCKET_ROWS", 500)
    df = bronze.read_by_day()
    assert column(df, "vendor_id") == list(range(NUM_ROWS))
    assert max_rows_per_task(df) <= 1000
