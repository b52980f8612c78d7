"""Test the physical plan properties that determine job cost at scale."""

import re

import pytest

from flagfall.catalog import QUERIES
from flagfall.plans import facts, silver
from flagfall.quality import queries as quality
from flagfall.reports import queries as reports
from flagfall.sources import datasets
from tests.support import get_physical_plan, setting

ANALYSES = [
    name for name in QUERIES if hasattr(quality, name) or hasattr(reports, name)
]


@pytest.mark.parametrize("name", ANALYSES)
def test_analyses_avoid_cross_joins_single_partitions_and_python_udfs(
    spark, awkward_dir, name
):
    plan = get_physical_plan(QUERIES[name](spark, awkward_dir))
    assert not re.search(
        "CartesianProduct|NestedLoopJoin|SinglePartition|EvalPython", plan
    )


def test_standardization_avoids_shuffles_and_prunes_unused_columns(spark, sample_dir):
    plan = get_physical_plan(QUERIES["standardize_trips"](spark, sample_dir))
    assert not re.search("Exchange|Python|Arrow|remarks|tolls_amount", plan)


def test_fact_broadcasts_only_static_dimensions(spark, awkward_dir):
    with setting(spark, "spark.sql.autoBroadcastJoinThreshold", "-1"):
        plan = get_physical_plan(
            facts.fact_from_bronze(datasets.bronze(spark, awkward_dir))
        )
    assert re.findall(r"\w*Exchange", plan) == ["BroadcastExchange"] * 4


@pytest.mark.parametrize(
    "name", ["vendor_scorecard", "route_fare_outliers", "fare_quote_model"]
)
def test_unbounded_tables_are_broadcast_only_below_threshold(spark, awkward_dir, name):
    result_df = QUERIES[name](spark, awkward_dir)
    assert "BroadcastHashJoin" in get_physical_plan(result_df.select("*"))
    with setting(spark, "spark.sql.autoBroadcastJoinThreshold", "1"):
        assert "Broadcast" not in get_physical_plan(result_df.select("*"))


def test_trips_are_filtered_before_shuffle_and_hashed_after(spark, awkward_dir):
    trips_df = silver.silver_trips(
        silver.repartition_valid_trips(datasets.bronze(spark, awkward_dir))
    )
    after_shuffle, _, before_shuffle = get_physical_plan(trips_df).partition("Exchange")
    assert "Filter" in before_shuffle and "Filter" not in after_shuffle
    assert "md5" in after_shuffle and "md5" not in before_shuffle


def test_report_pushes_down_validity_filters_and_prunes_columns(spark, awkward_dir):
    plan = get_physical_plan(QUERIES["rolling_zone_demand"](spark, awkward_dir))
    assert "md5" not in plan
    assert re.search(r"PushedFilters: .*GreaterThan\(fare_amount,0.0\)", plan)
    assert re.findall(r"(\w+):", plan.partition("ReadSchema: struct<")[2]) == [
        "pickup_datetime",
        "dropoff_datetime",
        "passenger_count",
        "trip_distance",
        "fare_amount",
        "pickup_location_id",
    ]
