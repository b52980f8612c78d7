"""Streams must produce the same tables regardless of batching, arrival order or restarts."""

from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from flagfall.cli import main
from flagfall.plans.ingest import get_quarantine_table
from flagfall.plans.views import read_zones
from flagfall.schemas import BRONZE, DOUBLE, STRING, build_schema
from flagfall.sources.tables import Table
from flagfall.streaming import layers, monitors, queries, reversals
from flagfall.streaming.jobs import build_stream_job
from flagfall.streaming.runner import (
    backfill,
    batch_sink,
    run_available_now,
    read_file_stream,
)
from tests.support import (
    INF,
    make_arrow_table,
    assert_same_table,
    column,
    list_data_files,
    make_df,
    run_named_statement,
    stopping_before,
    make_trip,
    to_tuples,
)


def deliver(inbox: Path, name: str, rows: pa.Table) -> None:
    inbox.mkdir(exist_ok=True)
    pq.write_table(rows, inbox / f"{name}.parquet")


def crash_before_commit(monkeypatch, job) -> None:
    """Run a job and make it fail after writing its next micro-batch but before committing it."""

    def inject_failure_after(write):
        def write_and_fail(*args) -> None:
            write(*args)
            raise OSError("stopped")

        return write_and_fail

    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="stopped"
    ):
        for name in ("append_once", "upsert"):
            patch.setattr(Table, name, inject_failure_after(getattr(Table, name)))
        run_available_now(job)


@pytest.fixture
def streamed(spark, here, warehouse, awkward_dir, monkeypatch):
    """Return a runner that streams edge-case trips in two batches, replaying the second one."""

    def run(job_name: str) -> None:
        rows = pq.read_table(f"{awkward_dir}/standardized_trips.parquet")
        inbox = Path(here.path, "inbox")
        midpoint = rows.num_rows // 2
        deliver(inbox, "first", rows[midpoint:])
        job = build_stream_job(
            job_name, read_file_stream(here / "inbox", BRONZE), warehouse
        )
        run_available_now(job)
        deliver(inbox, "second", rows[:midpoint])
        crash_before_commit(monkeypatch, job)
        run_available_now(job)

    return run


def assert_one_intact_version_per_trip(silver_df, dataset: str) -> None:
    actual = to_tuples(silver_df)
    versions = to_tuples(run_named_statement(dataset, "sl_trip_data"))
    assert sorted(row[0] for row in actual) == sorted({row[0] for row in versions})
    assert set(map(repr, actual)) <= set(map(repr, versions))


def test_silver_stream_deduplicates_trips(spark, dataset):
    assert_one_intact_version_per_trip(
        queries.stream_silver_dedup(spark, dataset), dataset
    )


def test_silver_stream_recovers_from_crash(streamed, warehouse, awkward_dir):
    streamed("silver")
    assert_one_intact_version_per_trip(
        warehouse.table("sl_trip_data").read(), awkward_dir
    )


def test_fact_and_metrics_are_consistent_after_crash_recovery(
    streamed, warehouse, awkward_dir
):
    streamed("gold")
    for name in ("fct_trip", "trip_metrics"):
        assert_same_table(
            warehouse.table(name).read(), run_named_statement(awkward_dir, name)
        )


@pytest.mark.parametrize(
    ("job", "layout", "statement"),
    [
        ("hourly_demand", monitors.HOURLY_DEMAND_LAYOUT, "stream_zone_hourly_demand"),
        ("daily_revenue", monitors.DAILY_REVENUE_LAYOUT, "stream_daily_revenue_upsert"),
        ("speed", monitors.SPEED_LAYOUT, "stream_sliding_speed"),
        ("zone_activity", monitors.ACTIVITY_LAYOUT, "stream_zone_busy_periods"),
        ("reversal_alerts", reversals.ALERTS_LAYOUT, "stream_reversal_alerts"),
    ],
)
def test_monitors_recover_from_crash(
    spark, streamed, warehouse, awkward_dir, job, layout, statement
):
    warehouse.table("dim_locations").overwrite(read_zones(spark, awkward_dir))
    streamed(job)
    stored_df = Table(warehouse.root / "monitors" / job, layout).read()
    actual_df = (
        monitors.get_busy_periods(stored_df) if job == "zone_activity" else stored_df
    )
    assert_same_table(actual_df, run_named_statement(awkward_dir, statement))


def test_bronze_and_quarantine_recover_from_crash(here, bronze, monkeypatch):
    paths = ["yellow_tripdata_2024-01.parquet"] * 3 + ["unplaced.parquet"]
    raw = pa.table({"file_path": paths, "VendorID": [1.0, 1.0, INF, 2.0]})
    deliver(Path(here.path, "inbox"), "first", raw)
    stream = read_file_stream(
        here / "inbox", build_schema(file_path=STRING, VendorID=DOUBLE)
    )
    job = layers.stream_to_bronze({"raw": stream}, bronze, here / "checkpoint")
    crash_before_commit(monkeypatch, job)
    run_available_now(job)
    assert column(bronze, "vendor_id") == [1, 1]
    assert column(get_quarantine_table(bronze), "reason") == [
        "bad_path",
        "infinite_integer",
    ]


@pytest.mark.parametrize("files", [1, 6])
def test_backfill_processes_each_row_exactly_once_across_batches(here, files):
    rows = make_arrow_table([make_trip(vendor_id=i) for i in range(12)])
    for index, record_batch in enumerate(rows.to_batches(12 // files)):
        deliver(Path(here.path, "table"), str(index), pa.table(record_batch))
    batches = []

    def collect_batch(batch_df, _token: str) -> None:
        batches.append(column(batch_df, "vendor_id"))

    def build_job(streams, checkpoint):
        return batch_sink(streams["trips"], collect_batch, checkpoint)

    backfill({"trips": (here / "table", BRONZE)}, build_job, deliveries=3)
    assert list(map(len, batches)) == [4, 4, 4]
    assert sorted(sum(batches, [])) == list(range(12))


def test_rewritable_table_is_rejected_as_stream_source(spark, warehouse):
    warehouse.bronze.append(make_df(spark, [make_trip()]))
    location = warehouse.bronze.location
    for inbox in (location, location / "pickup_date=2024-01-10", warehouse.root):
        with pytest.raises(SystemExit, match="may be rewritten"):
            main(
                [
                    "stream",
                    "gold",
                    "--inbox",
                    inbox.path,
                    "--warehouse",
                    warehouse.root.path,
                ]
            )


def test_batches_are_bounded_by_bytes(here, tmp_path):
    for name in "abcd":
        deliver(tmp_path / "inbox", name, make_arrow_table([make_trip()]))
    stream = read_file_stream(
        here / "inbox", BRONZE, 2 * (tmp_path / "inbox/a.parquet").stat().st_size
    )
    batch_sizes = []
    run_available_now(
        batch_sink(
            stream,
            lambda batch_df, _: batch_sizes.append(batch_df.count()),
            here / "checkpoint",
        )
    )
    assert batch_sizes == [2, 2]


def test_late_trip_rewrites_one_partition_even_after_crash(
    here, warehouse, tmp_path, monkeypatch
):
    trips = [make_trip(f"2024-01-0{day} 08:00") for day in (1, 2, 3)]
    deliver(tmp_path / "inbox", "first", make_arrow_table(trips))
    job = build_stream_job(
        "hourly_demand", read_file_stream(here / "inbox", BRONZE), warehouse
    )
    run_available_now(job)
    table = Table(
        warehouse.root / "monitors/hourly_demand", monitors.HOURLY_DEMAND_LAYOUT
    )
    files_before = list_data_files(table)

    deliver(
        tmp_path / "inbox", "late", make_arrow_table([make_trip("2024-01-02 09:00")])
    )
    with stopping_before(monkeypatch, "/hourly_demand/day=2024-01-02"):
        run_available_now(job)
    run_available_now(job)
    assert column(table, "trips") == [1, 1, 1, 1]
    assert [
        name.split("/")[0] for name in files_before.keys() - list_data_files(table)
    ] == ["day=2024-01-02"]
    assert (
        "RocksDB"
        in Path(warehouse.root.path, "_streams/hourly_demand/offsets/0").read_text()
    )


def test_streamed_trips_are_reported_only_with_stored_metrics(
    spark, awkward_dir, monkeypatch
):
    original_metrics_of = layers.metrics_of
    monkeypatch.setattr(
        layers, "metrics_of", lambda fact_df: original_metrics_of(fact_df).limit(0)
    )
    assert queries.stream_gold_trips(spark, awkward_dir).isEmpty()


def test_stream_runs_from_cli(warehouse, tmp_path):
    inbox = tmp_path / "inbox"
    for name in ("first", "second"):
        deliver(inbox, name, make_arrow_table([make_trip()]))
        main(
            [
                "stream",
                "daily_revenue",
                "--inbox",
                str(inbox),
                "--warehouse",
                warehouse.root.path,
            ]
        )
    table = Table(
        warehouse.root / "monitors" / "daily_revenue", monitors.DAILY_REVENUE_LAYOUT
    )
    assert to_tuples(table.read().select("trips", "revenue")) == [(2, 24.0)]
