"""Tests for ingesting files and raw tables. The corrupt files are synthetic test data."""

import re
from collections import defaultdict
from dataclasses import replace

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import lit, spark_partition_id
from pyspark.sql.pandas.types import from_arrow_schema

from flagfall.cli import main
from flagfall.functions.paths import with_partition_columns
from flagfall.operators.standardize import standardize
from flagfall.plans import queries
from flagfall.plans.bronze_upkeep import repair_dropped_rows
from flagfall.plans.incremental_ingest import (
    IncrementalIngest,
    has_incomplete_load,
    get_ledger_table,
)
from flagfall.plans.ingest import (
    get_file_report_table,
    ingest_files,
    ingest_tables,
    get_quarantine_table,
    read_files,
)
from flagfall.quality.queries import ingest_audit, schema_drift_report
from flagfall.schemas import SOURCE_TO_BRONZE_COLUMNS
from flagfall.sources import file_tasks
from flagfall.sources.file_tasks import FileStore
from flagfall.sources.landing import (
    PARQUET_FILES_GLOB,
    LandingFolder,
    get_storage_options,
)
from flagfall.sources.storage import Location
from tests.brute_force import landed_files, parse_partition_values
from tests.support import (
    INF,
    assert_same_rows,
    column,
    to_parquet_bytes,
    put_objects,
    to_tuples,
)

JANUARY_PARTITION = "taxi_type=yellow/year=2024/month=01"


def make_corrupt_parquet(columns: dict, column_index: int) -> bytes:
    """Build a Parquet file with several row groups and corrupt one column chunk in the last group."""
    content = bytearray(to_parquet_bytes(columns, row_group_size=100))
    metadata = pq.read_metadata(pa.BufferReader(content))
    chunk = metadata.row_group(metadata.num_row_groups - 1).column(column_index)
    content[chunk.data_page_offset : chunk.data_page_offset + 16] = b"\xff" * 16
    return bytes(content)


def test_ingested_rows_match_reference_reader(spark, dataset):
    expected = [row for file in landed_files(dataset) for row in file.rows]
    assert_same_rows(queries.ingest_landing_files(spark, dataset), expected)


def test_raw_tables_are_standardized_like_files(spark, awkward_dir):
    files = [file for file in landed_files(awkward_dir) if file.status == "loaded"]
    tables = {}
    for file in files:
        schema = from_arrow_schema(file.table.schema, prefer_timestamp_ntz=True)
        df = spark.createDataFrame(file.table, schema)
        tables[file.path] = df.withColumn("file_path", lit(file.path))
    assert_same_rows(standardize(tables), [row for file in files for row in file.rows])


def test_audit_reports_every_file(spark, dataset):
    expected = []
    for file in landed_files(dataset):
        read = file.table.num_rows if file.status == "loaded" else 0
        loaded = len(file.rows)
        expected.append(
            (
                file.path,
                *parse_partition_values(file.path),
                file.status,
                read,
                read - loaded,
                loaded,
            )
        )
    assert_same_rows(ingest_audit(spark, dataset), expected)


def test_loads_single_year_from_month_partitions(spark, dataset):
    pickups_by_partition = defaultdict(list)
    for file in landed_files(dataset):
        if file.rows and re.fullmatch(
            r"taxi_type=yellow/year=2023/month=[^/]*/[^/]*", file.path
        ):
            pickups_by_partition[parse_partition_values(file.path)].append(
                [row["pickup_datetime"] for row in file.rows]
            )
    expected = []
    for partition, pickups_per_file in pickups_by_partition.items():
        non_null_pickups = [
            pickup for pickups in pickups_per_file for pickup in pickups if pickup
        ]
        pickup_range = min(non_null_pickups, default=None), max(
            non_null_pickups, default=None
        )
        expected.append(
            (
                *partition,
                len(pickups_per_file),
                sum(map(len, pickups_per_file)),
                *pickup_range,
            )
        )
    assert_same_rows(queries.ingest_year_slice(spark, dataset), expected)


def test_schema_drift_report_lists_every_column_name_and_type(spark, dataset):
    def classify_type(dtype: pa.DataType) -> str:
        dtype = dtype.value_type if pa.types.is_dictionary(dtype) else dtype
        if pa.types.is_timestamp(dtype):
            return "zoned_timestamp" if dtype.tz else "timestamp"
        if pa.types.is_decimal(dtype):
            return "decimal"
        if dtype in (pa.string(), pa.large_string()):
            return "text"
        return (
            str(dtype) if dtype in (pa.int32(), pa.int64(), pa.float64()) else "other"
        )

    files_by_field = defaultdict(list)
    for file in landed_files(dataset):
        if file.table is not None and file.status != "ignored":
            for field in file.table.schema:
                files_by_field[field.name, classify_type(field.type)].append(file)
    expected = []
    for (name, dtype), files in files_by_field.items():
        num_rows = sum(file.table.num_rows for file in files)
        mtimes = [file.updated_at for file in files]
        expected.append(
            (
                name,
                dtype,
                SOURCE_TO_BRONZE_COLUMNS.get(name),
                len(files),
                num_rows,
                min(mtimes),
                max(mtimes),
            )
        )
    assert_same_rows(schema_drift_report(spark, dataset), expected)


@pytest.mark.parametrize(
    ("pattern", "expected"),
    [
        (
            "**.parquet",
            ["a/1/x.parquet", "a/1/y/z/deep.parquet", "b/2/x.parquet", "top.parquet"],
        ),
        ("a/*/*.parquet", ["a/1/x.parquet"]),
        ("?/2/x.*", ["b/2/x.parquet", "b/2/x.tmp"]),
        ("c/*", []),
    ],
)
def test_glob_patterns_select_files(landing, pattern, expected):
    names = [
        "a/1/x.parquet",
        "a/1/y/z/deep.parquet",
        "b/2/x.parquet",
        "b/2/x.tmp",
        "top.parquet",
    ]
    put_objects(landing, dict.fromkeys(names, b""))
    assert column(landing.find(pattern), "file_path") == expected


def test_missing_landing_folder_raises(landing):
    with pytest.raises(FileNotFoundError):
        landing.find()


def test_arbitrary_object_keys_are_stored_inside_landing_folder(
    spark, landing, tmp_path
):
    object_keys = [
        "../out.parquet",
        "/root.parquet",
        "a/",
        "a//b",
        "a/./b",
        "a/%=",
        "_temporary/x",
        "",
    ]
    objects = pa.table({"file_path": object_keys, "content": [b""] * len(object_keys)})
    landing.store_objects(spark.createDataFrame(objects))
    assert column(landing.find(), "file_path") == sorted(object_keys)
    assert [path.name for path in tmp_path.iterdir()] == ["landing"]


def test_storage_options_propagate_to_tasks(landing):
    put_objects(landing, {"a b.parquet": b""})
    mmap_landing = replace(landing, storage_options={"use_mmap": True})
    assert column(mmap_landing.find(), "file_path") == ["a b.parquet"]
    with pytest.raises(Exception, match="no_such_option"):
        replace(landing, storage_options={"no_such_option": 1}).find().collect()


def test_session_s3_config_propagates_to_file_store(spark):
    hadoop_conf = spark.sparkContext._jsc.hadoopConfiguration()
    uri = "s3a://bucket/landing%20zone"
    hadoop_conf.set("fs.s3a.endpoint.region", "eu-north-1")
    try:
        filesystem, root = FileStore(
            uri, get_storage_options(spark, uri) | {"anonymous": True}
        ).open()
    finally:
        hadoop_conf.unset("fs.s3a.endpoint.region")
    assert (filesystem.region, root) == ("eu-north-1", "bucket/landing zone")


@pytest.mark.parametrize(("group_rows", "part_bytes"), [(100, 2000), (300, 1000)])
def test_large_file_is_split_across_tasks(here, group_rows, part_bytes):
    landing = LandingFolder(here, batch_rows=30, part_bytes=part_bytes)
    content = to_parquet_bytes({"VendorID": range(1000)}, row_group_size=group_rows)
    put_objects(landing, {f"{JANUARY_PARTITION}/large.parquet": content})
    trips = landing.decode(with_partition_columns(landing.find())).withColumn(
        "task", spark_partition_id()
    )
    vendor_ids, partition_ids = zip(*to_tuples(trips.select("vendor_id", "task")))
    assert sorted(vendor_ids) == list(range(1000))
    assert len(set(partition_ids)) > 2


def test_ingest_decodes_each_row_once(here, bronze, tmp_path, monkeypatch):
    log_path = str(tmp_path / "decoded")

    class RowCountingParquetFile(pq.ParquetFile):
        def iter_batches(self, *args, **kwargs):
            for batch in super().iter_batches(*args, **kwargs):
                with open(log_path, "a") as log_file:
                    log_file.write("." * batch.num_rows)
                yield batch

    monkeypatch.setattr(file_tasks, "_open_parquet", RowCountingParquetFile)
    landing = LandingFolder(here / "landing", batch_rows=30, part_bytes=500)
    put_objects(
        landing,
        {
            f"{JANUARY_PARTITION}/one_group.parquet": to_parquet_bytes(
                {"VendorID": [INF, *range(999)]}
            )
        },
    )
    ingest_files(landing, PARQUET_FILES_GLOB, bronze)
    assert (bronze.read().count(), get_quarantine_table(bronze).read().count()) == (
        999,
        1,
    )
    assert (tmp_path / "decoded").stat().st_size == 1000


def test_partially_corrupt_file_loads_no_rows(here, bronze):
    landing = LandingFolder(here / "landing", part_bytes=2000)
    columns = {"VendorID": range(1000), "unused": range(1000)}
    put_objects(
        landing,
        {
            f"{JANUARY_PARTITION}/in_a_fed_column.parquet": make_corrupt_parquet(
                columns, 0
            ),
            f"{JANUARY_PARTITION}/in_an_unused_column.parquet": make_corrupt_parquet(
                columns, 1
            ),
            f"{JANUARY_PARTITION}/sound.parquet": to_parquet_bytes({"VendorID": [7]}),
        },
    )
    ingest_files(landing, PARQUET_FILES_GLOB, bronze)
    assert column(bronze, "vendor_id") == [7]
    assert column(get_file_report_table(bronze), "status") == [
        "loaded",
        "unreadable",
        "unreadable",
    ]


def test_load_matches_report_when_file_is_corrupted_after_read(landing):
    put_objects(
        landing, {f"{JANUARY_PARTITION}/a.parquet": to_parquet_bytes({"VendorID": [1]})}
    )
    load = read_files(landing, landing.find())
    put_objects(landing, {f"{JANUARY_PARTITION}/a.parquet": b"half an upload"})
    assert column(load.trips, "vendor_id") == column(load.report, "rows_loaded") == [1]


def test_repaired_rows_are_written_to_bronze_once(spark, warehouse):
    def ingest_invalid_row(vendor_id: int) -> None:
        raw_columns = {
            "file_path": [f"{JANUARY_PARTITION}/a"],
            "VendorID": [vendor_id],
            "passenger_count": [INF],
        }
        raw_columns |= {
            "lpep_pickup_datetime": ["2024-01-01"],
            "tpep_pickup_datetime": pa.nulls(1, "str"),
        }
        ingest_tables(
            {"raw": spark.createDataFrame(pa.table(raw_columns))}, warehouse.bronze
        )

    for vendor_id in (1, 2):
        ingest_invalid_row(vendor_id)
        for _ in range(2):
            main(["mend", "--warehouse", warehouse.root.path])
    bronze_df = warehouse.bronze.read().select(
        "vendor_id", "passenger_count", "pickup_datetime"
    )
    assert_same_rows(bronze_df, [(1, None, None), (2, None, None)])


def test_dropped_rows_are_quarantined_and_repairable(landing, bronze):
    columns = {
        "VendorID": [1, 2],
        "passenger_count": [1.0, -INF],
        "fare_amount": ["5", " 1_0"],
    }
    put_objects(landing, {f"{JANUARY_PARTITION}/a.parquet": to_parquet_bytes(columns)})
    ingest_files(landing, PARQUET_FILES_GLOB, bronze)
    quarantined_df = get_quarantine_table(bronze).read()
    assert column(bronze, "vendor_id") == [1]
    assert to_tuples(
        quarantined_df.select("reason", "bad_column", "raw_values.fare_amount")
    ) == [("infinite_integer", "passenger_count", " 1_0")]
    repaired_df = repair_dropped_rows(quarantined_df).select(
        "vendor_id", "passenger_count", "fare_amount", "month"
    )
    assert to_tuples(repaired_df) == [(2, None, 10.0, 1)]


def test_each_file_is_loaded_once(landing, bronze):
    job = IncrementalIngest(landing, bronze)
    first_path = f"{JANUARY_PARTITION}/first.parquet"
    second_path = f"{JANUARY_PARTITION}/second.parquet"
    put_objects(
        landing,
        {
            first_path: to_parquet_bytes({"VendorID": [1, 1]}),
            second_path: b"still uploading",
        },
    )
    job.run()
    put_objects(
        landing,
        {
            first_path: b"not read again",
            second_path: to_parquet_bytes({"VendorID": [2]}),
        },
    )
    assert column(job.run(), "file_path") == [second_path]
    assert job.run().isEmpty()
    assert column(bronze, "vendor_id") == [1, 1, 2]
    assert_same_rows(
        get_ledger_table(bronze).read().select("file_path", "load_no", "status"),
        [
            (first_path, 1, "loaded"),
            (second_path, 1, "unreadable"),
            (second_path, 2, "loaded"),
        ],
    )


def test_interrupted_load_completes_on_restart(landing, bronze, monkeypatch):
    columns = {"VendorID": [1, 2], "tpep_pickup_datetime": ["2024-01-01", "2024-01-02"]}
    put_objects(landing, {f"{JANUARY_PARTITION}/a.parquet": to_parquet_bytes(columns)})
    job = IncrementalIngest(landing, bronze)
    original_move_into = Location.move_into

    def move_with_partial_failure(
        source: Location, target: Location, files: list[str]
    ) -> None:
        files_to_move = [
            name for name in files if not name.startswith("pickup_date=2024-01-02/")
        ]
        original_move_into(source, target, files_to_move)
        if files_to_move != files:
            raise OSError("stopped")

    with monkeypatch.context() as patch, pytest.raises(OSError, match="stopped"):
        patch.setattr(Location, "move_into", move_with_partial_failure)
        job.run()
    assert has_incomplete_load(bronze) and column(bronze, "vendor_id") == [1]

    put_objects(
        landing, {f"{JANUARY_PARTITION}/b.parquet": to_parquet_bytes({"VendorID": [3]})}
    )
    job.run()
    assert not has_incomplete_load(bronze) and column(bronze, "vendor_id") == [1, 2]
    job.run()
    assert column(bronze, "vendor_id") == [1, 2, 3]
