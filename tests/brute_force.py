"""Plain Python reference implementation of the ingest rules, used to verify the Spark jobs."""

import io
import math
import re
from contextlib import suppress
from dataclasses import dataclass, field
from datetime import UTC, date, datetime, time
from decimal import Decimal
from functools import cache

import pyarrow as pa
import pyarrow.parquet as pq

from flagfall.schemas import (
    SOURCE_TO_BRONZE_COLUMNS,
    LONG,
    SLICE_COLUMNS,
    TIMESTAMP,
    TRIP_FIELDS,
)

_PATH_PATTERNS = (
    r"taxi_type=(\w+)/year=(\d{4})/month=(\d{1,2})",
    r"(\w+)_tripdata_(\d{4})-(\d{2})",
)
_INTEGER_COLUMNS = [
    trip_field.name for trip_field in TRIP_FIELDS if trip_field.dataType == LONG
]
_WHITESPACE = " \t\n\r\f\v"


def parse_partition_values(path: str) -> tuple:
    for pattern in _PATH_PATTERNS:
        if match := re.search(pattern, path, re.ASCII):
            return match[1], int(match[2]), int(match[3])
    return None, None, None


def to_number(value) -> float | None:
    if isinstance(value, str) and re.fullmatch(r"[!-~]+", value.strip(_WHITESPACE)):
        with suppress(ValueError):
            return float(value)
    return float(value) if isinstance(value, int | float | Decimal) else None


def to_timestamp(value) -> datetime | None:
    if isinstance(value, datetime):
        utc_value = value.astimezone(UTC) if value.tzinfo else value
        return datetime.combine(utc_value.date(), utc_value.time())
    if isinstance(value, date):
        return datetime.combine(value, time())
    pattern = r"\d{4}-\d\d-\d\d([ T]([01]\d|2[0-3]):\d\d:\d\d(\.\d{1,6})?)?"
    if isinstance(value, str) and re.fullmatch(
        pattern, value.strip(_WHITESPACE), re.ASCII
    ):
        with suppress(ValueError):
            return datetime.fromisoformat(value.strip(_WHITESPACE))
    return None


def to_bronze_row(raw_row: dict, path: str) -> dict | None:
    """Convert a raw row to a bronze row, or return None if it is dropped."""
    mapped_values = {
        SOURCE_TO_BRONZE_COLUMNS[name]: value
        for name, value in raw_row.items()
        if name in SOURCE_TO_BRONZE_COLUMNS
    }
    row = {
        trip_field.name: (
            to_timestamp if trip_field.dataType == TIMESTAMP else to_number
        )(mapped_values.get(trip_field.name))
        for trip_field in TRIP_FIELDS
    }
    for name in _INTEGER_COLUMNS:
        if row[name] is not None and math.isinf(row[name]):
            return None
        fits_int64 = row[name] is not None and -(2**63) <= row[name] < 2**63
        row[name] = math.trunc(row[name]) if fits_int64 else None
    return row | dict(zip(SLICE_COLUMNS, parse_partition_values(path)))


@dataclass
class LandedFile:
    path: str
    updated_at: datetime
    table: pa.Table | None = None
    rows: list[dict] = field(default_factory=list)

    @property
    def status(self) -> str:
        if not self.path.endswith(".parquet"):
            return "ignored"
        if parse_partition_values(self.path)[0] is None:
            return "bad_path"
        return "unreadable" if self.table is None else "loaded"


@cache
def landed_files(dataset: str) -> list[LandedFile]:
    """Return the files in a dataset's landing snapshot, each with its expected bronze rows."""
    files = []
    for record in pq.read_table(f"{dataset}/landing_files.parquet").to_pylist():
        file = LandedFile(record["file_path"], record["updated_at"])
        with suppress(pa.ArrowException, OSError):
            file.table = pq.ParquetFile(io.BytesIO(record["content"])).read()
        if file.status == "loaded":
            rows = [
                to_bronze_row(raw_row, file.path) for raw_row in file.table.to_pylist()
            ]
            file.rows = [row for row in rows if row]
        files.append(file)
    return files
