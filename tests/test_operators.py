"""Compare the timeline and percentile operators with brute-force reference implementations."""

import math
from collections import Counter

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from flagfall.functions.times import DAY, HOUR, MINUTE
from flagfall.operators import order_statistics, timelines
from tests.support import assert_same_rows

HYPOTHESIS_SETTINGS = settings(
    max_examples=6, deadline=None, derandomize=True, database=None
)

# Timestamps at and next to half hours around the epoch, to cover bucket, day and sign boundaries.
INSTANTS = st.builds(
    lambda step, offset: step * 30 * MINUTE + offset,
    st.integers(-60, 60),
    st.integers(-1, 1),
)
DURATIONS = st.sampled_from([1, 30 * MINUTE, HOUR, 5 * HOUR, 2 * DAY])


def keyed_rows_strategy(*value_strategies):
    return st.lists(
        st.tuples(st.sampled_from("ab"), *value_strategies), min_size=80, max_size=150
    )


def make_keyed_df(spark, rows: list[tuple], *columns: str):
    return spark.createDataFrame(pa.table(list(zip(*rows)), names=["key", *columns]))


@HYPOTHESIS_SETTINGS
@given(keyed_rows_strategy(INSTANTS, DURATIONS))
def test_daily_peak_concurrency(spark, rows):
    intervals = [(key, start, start + duration) for key, start, duration in rows]
    peaks = {}
    for key, ts, _ in sorted(intervals):
        concurrency = sum(
            other_key == key and start <= ts < end
            for other_key, start, end in intervals
        )
        if concurrency > peaks.get((key, ts // DAY), (0,))[0]:
            peaks[key, ts // DAY] = concurrency, ts
    actual_df = timelines.compute_daily_peak_concurrency(
        make_keyed_df(spark, intervals, "start", "end"), ["key"]
    )
    assert_same_rows(actual_df, [(key, *peak) for (key, _), peak in peaks.items()])


@HYPOTHESIS_SETTINGS
@given(keyed_rows_strategy(INSTANTS, st.booleans()), DURATIONS)
def test_forward_asof_join_matches_next_target_within_tolerance(
    spark, events, tolerance
):
    def compute_wait(key: str, start: int) -> int | None:
        waits = [
            ts - start
            for other_key, ts, is_target in events
            if is_target and other_key == key
        ]
        return min((wait for wait in waits if 0 < wait <= tolerance), default=None)

    source_counts = Counter((key, ts) for key, ts, is_target in events if not is_target)
    events_df = make_keyed_df(spark, events, "at", "is_target")
    expected = [
        (*event, count, compute_wait(*event)) for event, count in source_counts.items()
    ]
    assert_same_rows(
        timelines.asof_join_forward(events_df, ["key"], tolerance), expected
    )


@HYPOTHESIS_SETTINGS
@given(keyed_rows_strategy(INSTANTS), DURATIONS)
def test_counts_neighbours_within_radius(spark, events, radius):
    def count_neighbours(key: str, centre: int) -> int:
        return (
            sum(
                other_key == key and abs(ts - centre) <= radius
                for other_key, ts in events
            )
            - 1
        )

    expected = [
        (*event, count, count_neighbours(*event))
        for event, count in Counter(events).items()
    ]
    actual_df = timelines.count_neighbours(
        make_keyed_df(spark, events, "at"), ["key"], radius
    )
    assert_same_rows(actual_df, expected)


@HYPOTHESIS_SETTINGS
@given(keyed_rows_strategy(st.sampled_from([0.0, 7.0, 7.01]) | st.floats(0, 1e300)))
def test_percentiles_from_banded_cumulative_counts(spark, rows):
    expected = []
    for key in {key for key, _ in rows}:
        values = sorted(value for other_key, value in rows if other_key == key)
        lower_quartile = values[math.ceil(len(values) / 4) - 1]
        expected.append((key, lower_quartile, float(np.quantile(values, 0.5))))
    histogram_df = make_keyed_df(spark, rows, "value").groupBy("key", "value").count()
    actual_df = (
        order_statistics.add_banded_cumulative_counts(histogram_df, ["key"], "value")
        .groupBy("key")
        .agg(
            order_statistics.discrete_percentile("value", 0.25),
            order_statistics.interpolated_percentile("value", 0.5),
        )
    )
    assert_same_rows(actual_df, expected)
