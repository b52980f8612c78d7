"""A small edge-case dataset with many ties, boundary values and invalid values.

All data is synthetic, including the corrupt files and malformed lines.
"""

import random
from datetime import UTC, date, datetime, timedelta
from decimal import Decimal
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from flagfall import schemas
from tests.support import INF, NAN, make_arrow_table, to_parquet_bytes, make_trip

ZONES = [
    (1, "North", "Harbour", "Core Zone"),
    (2, "North", "Harbour", "Airport"),
    (3, "north ", "Hill, Upper", "airport"),
    (4, "Süd", None, "Outer Zone"),
    (5, None, "Marsh", None),
    (6, "Süd", "Field", "Airport"),
    (7, "Unknown", "Never served", "N/A"),
    (-8, "Süd", "Below zero", "Outer Zone"),
]

# Covers midnight, year ends, the date dimension's bounds, the epoch, and a DST gap and overlap.
TIMESTAMPS = [
    datetime(2023, 11, 5, 0, 45),
    datetime(2023, 12, 27, 23, 30),
    datetime(2023, 12, 31, 23, 30),
    *[datetime(2024, 1, day, 8) for day in (3, 10, 17, 24, 31, 31, 31, 31, 31, 31)],
    datetime(2024, 2, 7, 8),
    datetime(2024, 3, 10, 1, 45),
    datetime(1969, 12, 31, 23, 30),
    datetime(2009, 12, 31, 23, 30),
    datetime(2030, 12, 31, 23, 30),
]

MONTHS = [(2023, 12), (2023, 13), (2024, 1), (2024, 1), (2024, 2), (2024, 0)]

PATHS = [
    "taxi_type=yellow/year=2024/month=03/yellow_tripdata_2024-03.parquet",
    "taxi_type=green/year=2024/month=02/green_tripdata_2024-02.parquet",
    "taxi_type=yellow/year=2024/month=1/green_tripdata_2023-11.parquet",
    "old_tripdata_2020-01/taxi_type=green/year=2023/month=131/x.parquet",
    "inbox/envoi spécial/éyellow_tripdata_2024-04 (2).parquet",
    "yellow_tripdata_2023-07.parquet",
    "inbox/YELLOW_TRIPDATA_2024-04.parquet",
    "inbox/yellow_tripdata_2024-4.parquet",
    "",
]

NUMERIC_STRINGS = [
    *[
        "1",
        "2",
        " 3.0 ",
        "\t2\n",
        "12.9",
        "-12.9",
        "+.5",
        "3.",
        "1e1",
        "1_0",
        "1_0.2_5E0_1",
    ],
    *[
        "",
        "abc",
        "12d",
        "0x10",
        "1__0",
        "_1",
        "1_",
        "1e",
        ".",
        "$1",
        "٣",
        "1 ",
        "-nan",
        "1e300",
    ],
    None,
]
TIMESTAMP_STRINGS = [
    *[
        "2023-07-01",
        " 2023-07-01 10:00:00 ",
        "2023-07-01T10:30:00.25",
        "2024-03-10 02:30:00",
    ],
    *[
        "2023-02-29",
        "2023-07-01 24:00:00",
        "2023-07-01 10:00",
        "2023-07-01T10:00:00Z",
        "2023",
    ],
    *[
        "2023-07-01 10:00:00.1234567",
        "2023-07-01 10:00:60",
        "0000-01-01",
        "1692000000",
        "",
        None,
    ],
]

CSV_LINES = [
    "LocationID,Borough,Zone,service_zone",
    "1,North,Harbour,Core Zone",
    '"2","North","Harbour ""Old""","Airport"',
    '3,north ,"Hill, Lower",airport',
    '3,north ,"Hill, Upper",airport',
    '4,Süd,"",Outer Zone',
    "5,,,",
    '0009, padded ,"back\\slash\\",#',
    '10,"""","""""",", "',
    "999999999999999999,null,NULL,NaN",
    "9999999999999999999,Too,Long,Id",
    "",
    "11,Too,Few",
    "12,Too,Many,Fields,",
    " 13,Padded,Id,Zone",
    "-14,Signed,Id,Zone",
    ",No,Id,Zone",
    '15,"Unclosed,Quote,Zone',
    '16,Stray"Quote,Zone,Zone',
    '17,"Text" after,Zone,Zone',
    "LocationID,Borough,Zone,service_zone",
    "locationid,borough,zone,service_zone",
]


def _choose_mostly_valid(rng: random.Random, typical_values: list, edge_values: list):
    return rng.choice(edge_values if rng.random() < 0.08 else typical_values)


def _make_bronze_rows(rng: random.Random) -> list[dict]:
    rows = []
    for _ in range(1500):
        minutes = 5 * rng.randrange(16)
        microseconds = rng.choice([0, 0, 0, 1, 250_000])
        offset = timedelta(minutes=minutes, microseconds=microseconds)
        pickup = _choose_mostly_valid(
            rng, [rng.choice(TIMESTAMPS) + offset], [None, datetime(2024, 1, 5)]
        )
        year, month = rng.choice(MONTHS)
        row = make_trip(
            pickup,
            _choose_mostly_valid(
                rng,
                [1, 119 / 60, 5, 10, 10, 30, 31, 60],
                [-1, 0, 0.5, 180, 361, 1440, 3000],
            ),
            vendor_id=_choose_mostly_valid(rng, [1, 2], [None, 2**53, 2**53 + 1]),
            passenger_count=_choose_mostly_valid(rng, [1, 2], [None, 0, -1, 96]),
            trip_distance=_choose_mostly_valid(
                rng, [1.99, 2.0, 5.0, 5.01], [None, 0.0, NAN, INF, 100.0, 101.0]
            ),
            rate_code_id=_choose_mostly_valid(rng, [1, 1, 1, 2], [None, 0, 7, 99]),
            payment_type=_choose_mostly_valid(rng, [1, 1, 2], [None, 0, 5, -1]),
            fare_amount=_choose_mostly_valid(
                rng, [9.99, 10.0, 10.0, 10.5], [None, NAN, INF, -INF, 0.5, 30.0, 30.01]
            ),
            extra=rng.choice([0.0, -0.0, None]),
            tip_amount=_choose_mostly_valid(
                rng, [0.0, 0.01, 2.0, 2.005, 2.01, 5.0], [None, NAN, INF, -1.0, 0.005]
            ),
            total_amount=_choose_mostly_valid(
                rng, [12.0, 12.004, 0.125], [None, NAN, INF, 1e300, -0.125]
            ),
            pickup_location_id=_choose_mostly_valid(
                rng, [1, 1, 1, 1, 2, 3, 4, 5, -8], [None, 99]
            ),
            dropoff_location_id=_choose_mostly_valid(
                rng, [1, 2, 2, 3, 4, 6, -8], [None, 99]
            ),
            trip_type=rng.choice([None, 1, 2]),
            taxi_type=_choose_mostly_valid(
                rng, ["yellow", "yellow", "green"], ["Green", "green ", ""]
            ),
            year=year,
            month=month,
        )
        rows += [row] * _choose_mostly_valid(rng, [1], [2, 3])
        if rng.random() < 0.1:
            rows.append(
                row | {"passenger_count": 4, "month": rng.choice([month, month + 1])}
            )
        if rng.random() < 0.1 and row["fare_amount"]:
            rows += [row | {"fare_amount": -row["fare_amount"]}] * rng.choice([1, 1, 2])
    rng.shuffle(rows)
    return rows


def _make_raw_table(rng: random.Random, rows: list[dict], prefix: str) -> pa.Table:
    def inject_edge_values(name: str) -> pa.Array:
        edge_values = [NAN, 1.5, -0.5, 1e300, 2.0**63, -(2.0**63), INF]
        values = [None if row[name] is None else float(row[name]) for row in rows]
        mixed_values = [
            _choose_mostly_valid(rng, [value], edge_values + [value] * 12)
            for value in values
        ]
        return pa.array(mixed_values, pa.float64())

    bronze = make_arrow_table(rows)
    return pa.table(
        {
            "file_path": [_choose_mostly_valid(rng, PATHS[:3], PATHS) for _ in rows],
            "VendorID": bronze["vendor_id"],
            f"{prefix}_pickup_datetime": bronze["pickup_datetime"],
            f"{prefix}_dropoff_datetime": bronze["dropoff_datetime"],
            "passenger_count": inject_edge_values("passenger_count"),
            "RatecodeID": inject_edge_values("rate_code_id"),
            "PULocationID": bronze["pickup_location_id"],
            "DOLocationID": bronze["dropoff_location_id"],
            "payment_type": inject_edge_values("payment_type"),
            "trip_type": inject_edge_values("trip_type"),
            **{
                field.name: bronze[field.name]
                for field in bronze.schema
                if field.type == "double"
            },
        }
    )


def _make_yellow_table(rng: random.Random, rows: list[dict]) -> pa.Table:
    table = _make_raw_table(rng, rows, "tpep").drop_columns("trip_type")
    charge_columns = (
        "transit_tax",
        "tolls_amount",
        "improvement_surcharge",
        "congestion_surcharge",
    )
    for name in (*charge_columns, "airport_fee"):
        amounts = [
            _choose_mostly_valid(rng, [0.0, None], [0.01, 0.02, NAN]) for _ in rows
        ]
        table = table.append_column(name, [amounts])
    return table


def _make_text_table(rng: random.Random, num_rows: int) -> pa.Table:
    numeric_columns = [
        "VendorID",
        "passenger_count",
        "trip_distance",
        "RatecodeID",
        "PULocationID",
    ]
    numeric_columns += [
        "DOLocationID",
        "payment_type",
        "fare_amount",
        "tip_amount",
        "total_amount",
    ]
    infinity_strings = [" INF ", "-Infinity", "1e999"]
    return pa.table(
        {
            "file_path": rng.choices(PATHS, k=num_rows),
            "tpep_pickup_datetime": rng.choices(TIMESTAMP_STRINGS, k=num_rows),
            "tpep_dropoff_datetime": rng.choices(TIMESTAMP_STRINGS, k=num_rows),
            **{
                name: rng.choices(NUMERIC_STRINGS * 4 + infinity_strings, k=num_rows)
                for name in numeric_columns
            },
        }
    )


def make_landing_objects() -> dict[str, bytes]:
    """Return landing file contents keyed by path, each covering a different edge case."""
    noon = datetime(2023, 9, 5, 12)
    later = datetime(2024, 3, 10, 2, 30)
    valid_parquet = to_parquet_bytes(
        {"VendorID": [1, 1], "tpep_pickup_datetime": [noon, noon]}
    )
    tz_aware_timestamps = pa.array(
        [later.replace(tzinfo=UTC)], pa.timestamp("ms", "Asia/Tokyo")
    )
    tables = {
        "narrow": {
            "VendorID": pa.array([2], "int32"),
            "fare_amount": pa.array([0.1], "float32"),
        },
        "decimal": {
            "fare_amount": [Decimal("12.35")],
            "passenger_count": [Decimal("2.90")],
        },
        "text": {
            "RatecodeID": ["1", "", "x", " inf"],
            "tpep_pickup_datetime": TIMESTAMP_STRINGS[1:5],
        },
        "coded": {
            "payment_type": pa.array(["1", "2"]).dictionary_encode(),
            "extra": [True, None],
        },
        "zoned": {"pickup_datetime": tz_aware_timestamps},
        "nanos": {"lpep_pickup_datetime": pa.array([later], pa.timestamp("ns"))},
        "swapped": {
            "fare_amount": [noon],
            "pickup_datetime": [7],
            "dropoff_datetime": [date(2023, 9, 6)],
        },
        "case": {"vendorid": [1], "VendorID": [2], "PUlocationID": [3], "year": [1999]},
        "last_wins": {
            "tpep_pickup_datetime": [noon, noon],
            "pickup_datetime": [later, None],
        },
        "first_loses": {"pickup_datetime": [later], "tpep_pickup_datetime": [noon]},
        "nested": {"fare_amount": [[1.0]], "tip_amount": [{"a": 1.0}], "extra": [None]},
        "unrelated": {"remarks": ["a", "b", "c"]},
        "all_dropped": {"passenger_count": [INF, -INF]},
        "no_rows": {"VendorID": pa.array([], pa.int64())},
        "_hidden [1] 100%": {"VendorID": [2**53 + 1]},
    }
    partition_dir = "taxi_type=yellow/year=2023/month=09"
    return {
        **{
            f"{partition_dir}/{name}.parquet": to_parquet_bytes(table)
            for name, table in tables.items()
        },
        f"{partition_dir}/cut_off.parquet": valid_parquet[:-9],
        f"{partition_dir}/upload.parquet.tmp": valid_parquet,
        f"{partition_dir}/deeper/still/plain.parquet": valid_parquet,
        "taxi_type=yellow/year=2023/month=7/plain.parquet": valid_parquet,
        "taxi_type=yellow/year=2023/month=x/plain.parquet": valid_parquet,
        "taxi_type=yellow/year=2023/month=y/green_tripdata_2022-01.parquet": valid_parquet,
        "taxi_type=yellow/year=2024/month=13/plain.parquet": valid_parquet,
        "taxi_type=green/year=2023/month=11/empty.parquet": b"",
        "taxi_type=green/year=2024/month=01/error_page.parquet": b"<html>404</html>",
        "inbox/envoi spécial/green_tripdata_2023-10 (2).parquet": valid_parquet,
        "unplaced.parquet": valid_parquet,
        f"{partition_dir}/_temporary/plain.parquet": valid_parquet,
        "_downloads/green_tripdata_2023-10.parquet": valid_parquet,
        "taxi_type=green/year=2024/month=04/": b"",
        "/taxi_type=green/year=2024/month=02/leading_slash.parquet": valid_parquet,
    }


def _make_acquire_requests(rng: random.Random) -> list[dict]:
    return [
        {
            "request_id": request_id,
            "requested_at": rng.choice(
                [datetime(2023, 12, 31, 23, 59), datetime(2024, 3, 1)]
            ),
            "years": rng.choice(
                [None, [], [None], [2023, 2023, None], [24, 2024, 2025]]
            ),
            "taxi_types": rng.choice(
                [None, [], ["green"] * 2, ["Yellow", "green ", None, "%s"]]
            ),
            "months": rng.choice([None, [], [0, 13, 100, -1], [3, 7, 9, 9, 11, None]]),
            "force_reprocess": rng.choice([None, False, True]),
        }
        for request_id in range(60)
    ]


def make_edge_case_tables() -> dict[str, pa.Table]:
    rng = random.Random(7)
    bronze_rows = _make_bronze_rows(rng)
    first_arrival = datetime(2023, 12, 20)
    landing_objects = [
        {
            "file_path": path,
            "updated_at": first_arrival + timedelta(days),
            "content": content,
        }
        for days, (path, content) in enumerate(make_landing_objects().items())
    ]
    return {
        "standardized_trips": make_arrow_table(bronze_rows),
        "yellow_tripdata": _make_yellow_table(rng, bronze_rows[:300]),
        "green_tripdata": _make_raw_table(rng, bronze_rows[300:1200], "lpep"),
        "text_tripdata": _make_text_table(rng, 400),
        "landing_files": make_arrow_table(landing_objects, schemas.LANDING_OBJECTS),
        "acquire_requests": make_arrow_table(
            _make_acquire_requests(rng), schemas.ACQUIRE_REQUESTS
        ),
        "taxi_zone_lookup": pa.table(
            list(zip(*ZONES)), names=schemas.ZONE_LOOKUP.names
        ),
        "zone_csv_lines": pa.table(
            {"line_no": range(len(CSV_LINES)), "line_text": CSV_LINES}
        ),
    }


def write_edge_case_dataset(output_dir: Path) -> None:
    for name, table in make_edge_case_tables().items():
        pq.write_table(table, output_dir / f"{name}.parquet")
