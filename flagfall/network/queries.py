"""Query entry points that run each network analysis on a dataset directory."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from flagfall.network import zone_graph
from flagfall.plans.views import read_trips, read_zones


def zone_pagerank(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute each zone's PageRank centrality in the trip graph."""
    return zone_graph.compute_centrality(
        read_trips(spark, sf_dir), read_zones(spark, sf_dir)
    )


def zone_fastest_paths(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find the shortest travel time between connected zones, including pairs with no direct trips."""
    return zone_graph.find_fastest_paths(
        read_trips(spark, sf_dir), read_zones(spark, sf_dir)
    )


def zone_catchments(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Assign each zone to a catchment area."""
    return zone_graph.find_catchments(
        read_trips(spark, sf_dir), read_zones(spark, sf_dir)
    )


def zone_communities(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Group zones that have trips into service districts using community detection."""
    return zone_graph.detect_communities(
        read_trips(spark, sf_dir), read_zones(spark, sf_dir)
    )


def route_matrix_balancing(
    spark: SparkSession, sf_dir: str, month: date = date(2024, 2, 1), passes: int = 20
) -> DataFrame:
    """Estimate a smoothed origin-destination demand matrix for one month."""
    trips = read_trips(spark, sf_dir)
    zones = read_zones(spark, sf_dir)
    return zone_graph.balance_route_matrix(trips, zones, month, passes)
