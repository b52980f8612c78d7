"""Boundary and edge case tests for column expressions."""

import hashlib
from datetime import datetime, timedelta

import pyarrow as pa
import pytest
from hypothesis import example, given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col

from flagfall.functions import bins, keys, labels, numbers, parsing, paths, times
from tests import awkward, brute_force
from tests.support import INF, NAN, assert_same_rows, make_df, make_trip, to_tuples

HYPOTHESIS_SETTINGS = settings(
    max_examples=8, deadline=None, derandomize=True, database=None
)


def apply_column_function(spark, function, values, arrow_type=None) -> list:
    df = spark.createDataFrame(pa.table({"value": pa.array(values, arrow_type)}))
    return [row[0] for row in to_tuples(df.select(function(col("value"))))]


def text_list_strategy(*fragments: str):
    text_strategy = st.lists(st.sampled_from(fragments), max_size=6).map("".join)
    return st.lists(text_strategy, min_size=200, max_size=200)


@HYPOTHESIS_SETTINGS
@given(text_list_strategy(*"01_.eE+- \t\x0b\x1fd", "12", "999", "nan", "INF", "inity"))
@example([*awkward.NUMERIC_STRINGS, " +Inf\n", "9" * 400, "1_" * 20_000 + "1"])
def test_numbers_are_parsed_like_python_floats(spark, texts):
    parsed = apply_column_function(spark, parsing.parse_number, texts, pa.string())
    assert_same_rows(
        zip(texts, parsed), [(text, brute_force.to_number(text)) for text in texts]
    )


@HYPOTHESIS_SETTINGS
@given(
    text_list_strategy(
        "2024-02-29", "2023-02-29", " ", "T", "\n", "23:59:59", "24:00:00", ".5", "Z"
    )
)
@example(
    [*awkward.TIMESTAMP_STRINGS, "\x0b\f2024-01-01T00:00:00.000001\r\n", "1582-10-10"]
)
def test_parses_only_valid_timestamps_in_supported_format(spark, texts):
    parsed = apply_column_function(spark, parsing.parse_timestamp, texts, pa.string())
    assert parsed == [brute_force.to_timestamp(text) for text in texts]


@HYPOTHESIS_SETTINGS
@given(
    text_list_strategy(
        "taxi_type=a_1/year=2024/month=", "_tripdata_2023-", "1", "07", *"/éx\n"
    )
)
@example(awkward.PATHS)
def test_partition_directories_take_precedence_over_file_name(spark, texts):
    df = spark.createDataFrame(pa.table({"file_path": pa.array(texts, pa.string())}))
    actual = paths.with_partition_columns(df).withColumn(
        "has_slice", paths.has_slice("file_path")
    )
    expected_partitions = [
        (text, *brute_force.parse_partition_values(text)) for text in texts
    ]
    assert to_tuples(actual) == [
        (*row, row[1] is not None) for row in expected_partitions
    ]


def test_builds_directory_and_file_name_from_partition_values(spark):
    df = make_df(spark, [make_trip(month=3), make_trip(month=112)])
    assert to_tuples(df.select(paths.monthly_folder(), paths.monthly_file_name())) == [
        ("taxi_type=yellow/year=2024/month=03/", "yellow_tripdata_2024-03.parquet"),
        ("taxi_type=yellow/year=2024/month=112/", "yellow_tripdata_2024-112.parquet"),
    ]


def test_truncate_to_long_rounds_toward_zero_and_nulls_out_of_range_values(spark):
    cases = {
        12.9: 12,
        -12.9: -12,
        -(2.0**63): -(2**63),
        2.0**63: None,
        NAN: None,
        -INF: None,
    }
    assert apply_column_function(spark, numbers.truncate_to_long, list(cases)) == list(
        cases.values()
    )


@pytest.mark.parametrize(
    ("measure", "position", "cases"),
    [
        (
            "trip_duration_minutes",
            0,
            {9: "short", 10: "medium", 30: "medium", 31: "long"},
        ),
        (
            "trip_distance",
            1,
            {1.99: "0-2 miles", 2: "2-5 miles", 5: "2-5 miles", 5.01: "5+ miles"},
        ),
        (
            "fare_amount",
            2,
            {9.99: "low", 10: "medium", 30: "medium", 30.01: "high", None: "high"},
        ),
        (
            "tip_amount",
            3,
            {0: "no tip", 0.01: "low", 2: "low", 2.01: "standard", 5: "standard"},
        ),
        (
            "tip_amount",
            3,
            dict.fromkeys([0.005, 2.005, 5.01, -1, NAN, None], "generous"),
        ),
    ],
)
def test_bin_boundaries(spark, measure, position, cases):
    measures = ("trip_duration_minutes", "trip_distance", "fare_amount", "tip_amount")
    columns = dict.fromkeys(measures, [1.0] * len(cases)) | {measure: list(cases)}
    binned_df = spark.createDataFrame(pa.table(columns)).select(*bins.trip_bins())
    assert [row[position] for row in to_tuples(binned_df)] == list(cases.values())


def test_tip_ratio_rounds_half_away_from_zero(spark):
    cases = {(1.0, 3.0): 0.33, (1.0, 8.0): 0.13, (-1.0, 8.0): -0.13}
    cases |= {(1.0, 0.0): None, (INF, 4.0): INF}
    df = make_df(
        spark, [make_trip(tip_amount=tip, fare_amount=fare) for tip, fare in cases]
    )
    assert [row[0] for row in to_tuples(df.select(bins.tip_ratio()))] == list(
        cases.values()
    )


def test_maps_codes_to_labels(spark):
    codes = [None, 0, 1, 2, 3, 4, 5, 6, 99]
    assert apply_column_function(spark, labels.payment_method, codes) == [
        *["Unknown", "Unknown", "Credit card", "Cash", "No charge"],
        *["Dispute", "Unknown", "Voided trip", "Other"],
    ]
    assert apply_column_function(spark, labels.rate_type, codes) == [
        *["Unknown", "Unknown", "Standard rate", "JFK", "Newark"],
        *["Nassau or Westchester", "Negotiated fare", "Group ride", "Other"],
    ]


def test_trip_id_is_md5_of_canonical_key_string(spark):
    null = keys.NULL_KEY_PART
    cases = {
        "1-2024-01-10 08:00:00-2024-01-10 08:10:00-1-2-1200": make_trip(),
        "1-2024-03-10 02:30:00.25-2024-03-10 02:40:00.25-1-2--13": make_trip(
            "2024-03-10 02:30:00.250", total_amount=-0.125
        ),
        f"{null}-{null}-{null}-1-2-{null}": make_trip(
            None, vendor_id=None, total_amount=NAN
        ),
    }
    ids = to_tuples(make_df(spark, list(cases.values())).select(keys.trip_id()))
    assert ids == [(hashlib.md5(text.encode()).hexdigest(),) for text in cases]


def test_row_hash_distinguishes_null_positions(spark):
    df = make_df(
        spark,
        [
            make_trip(vendor_id=None, trip_type=5),
            make_trip(vendor_id=5, trip_type=None),
        ],
    )
    assert df.select(keys.row_hash(["vendor_id", "trip_type"])).distinct().count() == 2


def test_minutes_are_truncated_and_ignore_daylight_saving(spark):
    rows = [
        make_trip(minutes=59 / 60),
        make_trip(minutes=119 / 60),
        make_trip("2024-03-10 01:30", minutes=120),
    ]
    assert to_tuples(make_df(spark, rows).select(times.trip_minutes())) == [
        (0.0,),
        (1.0,),
        (120.0,),
    ]


def test_period_index_before_and_after_unix_epoch(spark):
    timestamps = [
        datetime(1970, 1, 1) + timedelta(microseconds=offset)
        for offset in (-1, 0, times.HOUR)
    ]
    hours = apply_column_function(
        spark,
        lambda ts: times.period_index(times.to_micros(ts), times.HOUR),
        timestamps,
    )
    assert hours == [-1, 0, 1]
    assert (
        apply_column_function(
            spark, lambda ts: times.from_micros(times.to_micros(ts)), timestamps
        )
        == timestamps
    )
