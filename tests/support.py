"""Helpers to build small inputs and to compare results."""

import io
import math
from collections.abc import Iterable, Iterator
from contextlib import contextmanager, redirect_stdout
from datetime import datetime, timedelta
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from flagfall.schemas import BRONZE
from flagfall.sources.landing import LandingFolder
from flagfall.sources.storage import Location
from flagfall.sources.tables import Table
from flagfall.statements import statement

NAN, INF = math.nan, math.inf


def make_trip(
    pickup: str | datetime | None = "2024-01-10 08:00", minutes: float = 10, **overrides
) -> dict:
    """Build a bronze trip row from valid defaults, applying ``overrides``."""
    start = datetime.fromisoformat(pickup) if isinstance(pickup, str) else pickup
    return {
        "vendor_id": 1,
        "pickup_datetime": start,
        "dropoff_datetime": start and start + timedelta(minutes=minutes),
        "passenger_count": 1,
        "trip_distance": 2.0,
        "rate_code_id": 1,
        "payment_type": 1,
        "fare_amount": 10.0,
        "extra": 0.0,
        "tip_amount": 2.0,
        "total_amount": 12.0,
        "pickup_location_id": 1,
        "dropoff_location_id": 2,
        "trip_type": None,
        "taxi_type": "yellow",
        "year": 2024,
        "month": 1,
    } | overrides


def make_arrow_table(rows: list[dict], schema: StructType = BRONZE) -> pa.Table:
    return pa.Table.from_pylist(rows, to_arrow_schema(schema))


def make_df(
    spark: SparkSession, rows: list[dict], schema: StructType = BRONZE
) -> DataFrame:
    return spark.createDataFrame(make_arrow_table(rows, schema), schema)


def to_parquet_bytes(table: pa.Table | dict, **options) -> bytes:
    buffer = io.BytesIO()
    pq.write_table(pa.table(table), buffer, **options)
    return buffer.getvalue()


def put_objects(landing: LandingFolder, objects: dict[str, bytes]) -> None:
    """Write files into a landing folder to simulate an upload."""
    for name, content in objects.items():
        path = Path(landing.location.path, name)
        path.parent.mkdir(parents=True, exist_ok=True)
        path.write_bytes(content)


@contextmanager
def setting(spark: SparkSession, key: str, value: str) -> Iterator[None]:
    """Temporarily override a Spark session config value."""
    previous_value = spark.conf.get(key, None)
    spark.conf.set(key, value)
    try:
        yield
    finally:
        if previous_value is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, previous_value)


@contextmanager
def stopping_before(monkeypatch, ending: str) -> Iterator[None]:
    """Inject a failure before any rename to a path with the suffix ``ending``, and expect the block to raise."""
    original_rename_to = Location.rename_to

    def fail_or_rename(source: Location, target: Location) -> None:
        if target.path.endswith(ending):
            raise OSError("stopped")
        original_rename_to(source, target)

    with monkeypatch.context() as patch, pytest.raises(Exception, match="stopped"):
        patch.setattr(Location, "rename_to", fail_or_rename)
        yield


def get_physical_plan(df: DataFrame) -> str:
    """Return the physical plan as text, starting with the final operator."""
    long_metadata_conf = setting(
        df.sparkSession, "spark.sql.maxMetadataStringLength", "10000"
    )
    with long_metadata_conf, redirect_stdout(io.StringIO()) as output:
        df.explain()
    return output.getvalue()


def list_data_files(table: Table | Path) -> dict[str, int]:
    """Map the non-hidden Parquet files under a table or directory to their modification times."""
    root = table if isinstance(table, Path) else Path(table.location.path)
    files = {str(path.relative_to(root)): path for path in root.rglob("*.parquet")}
    return {
        name: path.stat().st_mtime_ns for name, path in files.items() if name[0] != "_"
    }


def list_scratch_purposes(scratch_root: Path) -> list[str]:
    """Return the sorted purpose prefixes of the scratch directory names in ``scratch_root``."""
    return sorted(
        scratch_dir.name.rpartition("-")[0] for scratch_dir in scratch_root.iterdir()
    )


def run_sql(dataset_dir: str, sql: str) -> pa.Table:
    """Run DuckDB SQL over the tables in a dataset directory."""
    with duckdb.connect() as connection:
        for path in Path(dataset_dir).glob("*.parquet"):
            connection.read_parquet(str(path)).create_view(path.stem)
        return connection.sql(sql).to_arrow_table()


def run_named_statement(dataset_dir: str, name: str) -> pa.Table:
    """Run one of the library's named SQL statements in DuckDB."""
    return run_sql(dataset_dir, statement(name))


def query_valid_trips(dataset_dir: str, sql: str) -> pa.Table:
    """Run DuckDB SQL with the dataset's valid trips available as the ``trips`` CTE."""
    return run_sql(
        dataset_dir, f"WITH trips AS ({statement('valid_trips')}) FROM ({sql})"
    )


def to_tuples(rows: DataFrame | pa.Table | Iterable) -> list[tuple]:
    if isinstance(rows, DataFrame):
        rows = rows.toArrow()
    if isinstance(rows, pa.Table):
        return list(zip(*[column.to_pylist() for column in rows.columns]))
    return [
        tuple(row.values()) if isinstance(row, dict) else tuple(row) for row in rows
    ]


def column(source: DataFrame | Table, name: str) -> list:
    """Collect the values of one column in ascending order."""
    source = source.read() if isinstance(source, Table) else source
    return sorted(value for (value,) in to_tuples(source.select(name)))


def _sort_key(row: tuple) -> tuple:
    """Build a sort key with non-float values first, so that rounding errors cannot reorder rows."""
    non_floats = [repr(value) for value in row if not isinstance(value, float)]
    floats = [value for value in row if isinstance(value, float)]
    return non_floats, [
        (True, 0.0) if math.isnan(value) else (False, value) for value in floats
    ]


def _values_equal(one, other) -> bool:
    if isinstance(one, float) and isinstance(other, float):
        both_nan = math.isnan(one) and math.isnan(other)
        return both_nan or math.isclose(one, other, rel_tol=1e-9, abs_tol=1e-9)
    return one == other


def assert_same_rows(actual, expected) -> None:
    """Assert that rows match in any order, including duplicates. NaN equals NaN; floats use a tolerance."""
    actual_rows = sorted(to_tuples(actual), key=_sort_key)
    expected_rows = sorted(to_tuples(expected), key=_sort_key)
    for left, right in zip(actual_rows, expected_rows):
        assert len(left) == len(right) and all(
            map(_values_equal, left, right)
        ), f"{left} is not {right}"
    assert len(actual_rows) == len(
        expected_rows
    ), f"{len(actual_rows)} rows instead of {len(expected_rows)}"


def assert_same_table(actual: DataFrame | pa.Table, expected: pa.Table) -> None:
    """Assert that column names, column types and rows match, ignoring row order."""
    actual_table = actual.toArrow() if isinstance(actual, DataFrame) else actual
    schemas = [
        [(field.name, field.type) for field in table.schema]
        for table in (actual_table, expected)
    ]
    assert schemas[0] == schemas[1], f"{schemas[0]} is not {schemas[1]}"
    assert_same_rows(actual_table, expected)
