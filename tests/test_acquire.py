"""Tests for fetching monthly files. The error page is synthetic test data."""

import re
from collections import Counter
from datetime import date
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from flagfall.plans import queries
from flagfall.plans.acquire import FetchRequest, acquire, fetch_to_landing
from flagfall.sources.datasets import RAW_TABLES
from flagfall.sources.publishers import TablePublisher, UrlPublisher
from tests.brute_force import to_bronze_row, landed_files, parse_partition_values
from tests.support import (
    assert_same_rows,
    column,
    list_data_files,
    to_parquet_bytes,
    put_objects,
    run_sql,
    to_tuples,
)

TODAY = date(2024, 3, 20)
YELLOW = {"years": [2024], "taxi_types": ["yellow"]}


def folder(month: int, year: int = 2024, taxi_type: str = "yellow") -> str:
    return f"taxi_type={taxi_type}/year={year}/month={month:02}"


def file_name(month: int, year: int = 2024, taxi_type: str = "yellow") -> str:
    return f"{taxi_type}_tripdata_{year}-{month:02}.parquet"


def collect_outcomes(report) -> list[tuple]:
    return sorted(to_tuples(report.select("month", "status", "rows_landed")))


def make_raw_df(spark, months: list[int], **columns):
    paths = [f"anywhere/{file_name(month)}" for month in months]
    return spark.createDataFrame(pa.table({"file_path": paths, **columns}))


def test_downloads_are_atomic(landing, tmp_path, caplog):
    content = to_parquet_bytes({"VendorID": [1, 2]})
    (tmp_path / file_name(1)).write_bytes(content)
    (tmp_path / file_name(2)).write_text("<html>try again later</html>")
    publisher = UrlPublisher(tmp_path.as_uri())
    request = FetchRequest(TODAY, **YELLOW)

    report = fetch_to_landing(request, publisher, landing)
    assert collect_outcomes(report) == [
        (1, "landed", 2),
        (2, "failed", 0),
        (3, "not_found", 0),
    ]
    assert f"{folder(2)}/: ArrowInvalid" in caplog.text
    stored_files = [
        path for path in Path(landing.location.path).rglob("*") if path.is_file()
    ]
    assert [(path.name, path.read_bytes()) for path in stored_files] == [
        (file_name(1), content)
    ]

    (tmp_path / file_name(2)).write_bytes(content)
    report = fetch_to_landing(request, publisher, landing)
    assert collect_outcomes(report) == [
        (1, "skipped", 0),
        (2, "landed", 2),
        (3, "not_found", 0),
    ]


def test_forced_download_overwrites_existing_file(landing, tmp_path):
    landed_path = f"{folder(1)}/{file_name(1)}"
    put_objects(landing, {landed_path: to_parquet_bytes({"VendorID": [1]})})
    (tmp_path / file_name(1)).write_bytes(to_parquet_bytes({"VendorID": [2, 3]}))
    fetch_to_landing(
        FetchRequest(TODAY, force=True, **YELLOW),
        UrlPublisher(tmp_path.as_uri()),
        landing,
    )
    stored_table = pq.ParquetFile(Path(landing.location.path, landed_path)).read()
    assert to_tuples(stored_table) == [(2,), (3,)]


def test_force_overwrites_only_requested_months(spark, landing):
    root = Path(landing.location.path)
    initial_publisher = TablePublisher(
        {"a": make_raw_df(spark, [1, 2], VendorID=[1, 2])}
    )
    fetch_to_landing(FetchRequest(TODAY, **YELLOW), initial_publisher, landing)
    january_files = list_data_files(root / folder(1))

    updated_publisher = TablePublisher(
        {
            "a": make_raw_df(spark, [1, 2, 2], VendorID=[9, 3, 3]),
            "b": make_raw_df(spark, [2], VendorID=[" 4"], remarks=["kept as it is"]),
        }
    )
    for _ in range(2):
        report = fetch_to_landing(
            FetchRequest(TODAY, months=[2], force=True, **YELLOW),
            updated_publisher,
            landing,
        )
        assert collect_outcomes(report) == [(2, "landed", 3)]
    february_tables = [
        pq.ParquetFile(path).read() for path in (root / folder(2)).glob("*.parquet")
    ]
    row_counts = Counter(
        row[1:] for table in february_tables for row in to_tuples(table)
    )
    assert row_counts == {(3,): 2, (" 4", "kept as it is"): 1}
    assert list_data_files(root / folder(1)) == january_files


def test_new_month_loads_full_year_and_rerun_is_idempotent(spark, landing, bronze):
    put_objects(
        landing,
        {
            f"{folder(1)}/old.parquet": to_parquet_bytes({"VendorID": [1]}),
            "taxi_type=yellow/year=2023/month=01/old.parquet": to_parquet_bytes(
                {"VendorID": [8]}
            ),
        },
    )
    publisher = TablePublisher({"a": make_raw_df(spark, [1, 2, 4], VendorID=[9, 2, 4])})
    for status, row_count in (("landed", 1), ("skipped", 0)):
        report = acquire(FetchRequest(TODAY, **YELLOW), publisher, landing, bronze)
        assert collect_outcomes(report) == [
            (1, "skipped", 0),
            (2, status, row_count),
            (3, "not_found", 0),
        ]
        assert column(bronze, "vendor_id") == [1, 2]


def test_default_request_appends_years_with_new_files(spark, dataset):
    files = landed_files(dataset)
    months = [(2023, month) for month in range(1, 13)] + [
        (2024, month) for month in range(1, 6)
    ]
    prefix_by_file_name = {
        file_name(month, year, taxi_type): f"{folder(month, year, taxi_type)}/"
        for taxi_type in ("yellow", "green")
        for year, month in months
    }
    missing_prefixes = {
        name: prefix
        for name, prefix in prefix_by_file_name.items()
        if not any(file.path.startswith(prefix) for file in files)
    }
    added, changed_year_prefixes = Counter(), set()
    for table in RAW_TABLES:
        for raw_row in pq.read_table(f"{dataset}/{table}.parquet").to_pylist():
            if prefix := missing_prefixes.get(raw_row["file_path"].split("/")[-1]):
                changed_year_prefixes.add(prefix.partition("month=")[0])
                added[parse_partition_values(prefix)] += (
                    to_bronze_row(raw_row, prefix) is not None
                )
    for file in files:
        if (
            file.rows
            and re.sub(r"month=[^/]*/[^/]*$", "", file.path) in changed_year_prefixes
        ):
            added[parse_partition_values(file.path)] += len(file.rows)

    counts_sql = (
        "SELECT taxi_type, year, month, count(*) FROM standardized_trips GROUP BY ALL"
    )
    existing = Counter(
        {row[:3]: row[3] for row in to_tuples(run_sql(dataset, counts_sql))}
    )
    expected = [
        (*key, existing[key], added[key], total)
        for key, total in (existing + added).items()
    ]
    assert added.total() > 0
    assert_same_rows(queries.acquire_and_ingest(spark, dataset), expected)
