"""Sketch estimates must match the exact results within their stated error bounds."""

from bisect import bisect_left, bisect_right

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, when

from flagfall.reports import queries, sketches
from tests.support import query_valid_trips, to_tuples


def index_by_key(rows, key_length: int) -> dict[tuple, tuple]:
    rows = to_tuples(rows)
    by_key = {row[:key_length]: row[key_length:] for row in rows}
    assert len(by_key) == len(rows) > 0
    return by_key


def about(exact: int):
    return pytest.approx(exact, rel=0.05, abs=2)


def test_quantiles_are_within_rank_error(spark, dataset):
    exact_sql = f"""
        SELECT taxi_type, year, month, measure, list(amount ORDER BY amount)
        FROM (UNPIVOT trips ON {", ".join(sketches.MEASURES)} INTO NAME measure VALUE amount)
        WHERE isfinite(amount)
        GROUP BY ALL
    """
    groups = index_by_key(query_valid_trips(dataset, exact_sql), 4)
    actual = index_by_key(queries.approx_trip_quantiles(spark, dataset), 5)
    assert actual.keys() == {
        (*group, pct) for group in groups for pct in (25, 50, 75, 90, 99)
    }
    for (*group, percentile), (count, estimate) in actual.items():
        (values,) = groups[tuple(group)]
        assert count == len(values) and values[0] <= estimate <= values[-1]
        assert bisect_left(values, estimate) <= (percentile / 100 + 0.005) * count + 1
        assert bisect_right(values, estimate) >= (percentile / 100 - 0.005) * count - 1


def test_trip_in_multiple_months_counts_once_at_coarser_grains(spark, dataset):
    exact_sql = """
        SELECT
            ['month', 'taxi_type', 'total'][1 + grouping(taxi_type) + grouping(month)],
            taxi_type, year, month, count(*),
            count(DISTINCT (vendor_id, pickup_datetime, dropoff_datetime,
                pickup_location_id, dropoff_location_id, total_amount))
        FROM trips
        GROUP BY GROUPING SETS ((taxi_type, year, month), (taxi_type), ())
    """
    groups = index_by_key(query_valid_trips(dataset, exact_sql), 4)
    expected = {
        group: (row_count, about(trip_count))
        for group, (row_count, trip_count) in groups.items()
    }
    assert index_by_key(queries.approx_distinct_trips(spark, dataset), 4) == expected


def test_route_active_on_multiple_days_counts_once_per_week(spark, dataset):
    exact_sql = """
        WITH rides AS (
            SELECT pickup_datetime::DATE AS day, (pickup_location_id, dropoff_location_id) AS route
            FROM trips
            WHERE pickup_location_id IS NOT NULL AND dropoff_location_id IS NOT NULL
        )
        SELECT
            last_day,
            count(*) FILTER (day = last_day),
            count(DISTINCT route) FILTER (day = last_day),
            count(DISTINCT route)
        FROM (SELECT DISTINCT day AS last_day FROM rides)
        JOIN rides ON day BETWEEN last_day - 6 AND last_day
        GROUP BY ALL
    """
    daily_counts = index_by_key(query_valid_trips(dataset, exact_sql), 1)
    expected = {
        day: (trips, *map(about, routes))
        for day, (trips, *routes) in daily_counts.items()
    }
    assert index_by_key(queries.approx_active_routes(spark, dataset), 1) == expected


def assert_heavy_hitter_routes(actual_df, exact_counts) -> None:
    reported = index_by_key(actual_df, 3)
    routes = index_by_key(exact_counts, 3)
    assert reported.keys() <= routes.keys()
    for route, (total, trip_count) in routes.items():
        if route in reported:
            assert trip_count >= 0.001 * total
            assert reported[route] == (
                total,
                pytest.approx(trip_count, abs=0.001 * total),
            )
        else:
            assert trip_count < 0.002 * total


def test_reports_heavy_hitters_and_omits_infrequent_routes(spark, dataset):
    exact_sql = """
        SELECT
            taxi_type, pickup_location_id, dropoff_location_id,
            (sum(count(*)) OVER (PARTITION BY taxi_type))::BIGINT, count(*)
        FROM trips
        WHERE pickup_location_id IS NOT NULL AND dropoff_location_id IS NOT NULL
        GROUP BY 1, 2, 3
    """
    assert_heavy_hitter_routes(
        queries.approx_heavy_routes(spark, dataset),
        query_valid_trips(dataset, exact_sql),
    )


def test_finds_heavy_hitters_when_routes_exceed_sketch_capacity(spark):
    num_rows = 30 * sketches.MAX_TRACKED_ROUTES
    row_id = col("id")
    origin = when(row_id % 3 == 0, -1).when(row_id % 491 < 2, -2).otherwise(row_id)
    trips_df = spark.range(num_rows).select(
        lit("yellow").alias("taxi_type"),
        origin.alias("pickup_location_id"),
        lit(7).alias("dropoff_location_id"),
    )
    exact_df = trips_df.groupBy(*trips_df.columns).agg(lit(num_rows), F.count("*"))
    assert_heavy_hitter_routes(sketches.find_heavy_hitter_routes(trips_df), exact_df)
