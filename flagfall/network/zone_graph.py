"""Graph analyses of the zone network.

Each analysis scans the trips once, aggregates to one row per route, and iterates only on that table.
"""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    min_by,
    posexplode,
    struct,
    xxhash64,
)

from flagfall.functions.numbers import sum_if
from flagfall.functions.times import SECOND, period_index, pickup_month, trip_micros
from flagfall.operators import graphs
from flagfall.operators.order_statistics import (
    add_cumulative_counts,
    discrete_percentile,
)
from flagfall.plans.dimensions import filter_known_zones
from flagfall.schemas import ROUTE_COLUMNS
from flagfall.sources.scratch import materialize

# Minimum trips on a route for its median duration to be a reliable edge weight.
MIN_EDGE_TRIPS = 3

_EDGE_COLUMNS = ("src", "dst")


def _as_edges(trips: DataFrame) -> DataFrame:
    return trips.withColumnsRenamed(dict(zip(ROUTE_COLUMNS, _EDGE_COLUMNS)))


def _to_interzone_edges(trips: DataFrame) -> DataFrame:
    return _as_edges(trips).where(col("src") != col("dst"))


def _build_flow_edges(trips: DataFrame, zones: DataFrame) -> DataFrame:
    """Build edges between distinct known zones, weighted by trip count."""
    route_counts = (
        _to_interzone_edges(trips)
        .groupBy(*_EDGE_COLUMNS)
        .agg(count("*").alias("weight"))
    )
    return materialize(
        filter_known_zones(route_counts, zones, *_EDGE_COLUMNS), "zone-flows"
    )


def _compute_weighted_degrees(edges: DataFrame) -> DataFrame:
    """Count outbound and inbound trips for each zone with at least one edge."""
    is_outbound = col("end") == 0
    return (
        edges.select(posexplode(array(*_EDGE_COLUMNS)).alias("end", "id"), "weight")
        .groupBy("id")
        .agg(
            sum_if(is_outbound, "weight").alias("out_trips"),
            sum_if(~is_outbound, "weight").alias("in_trips"),
        )
    )


def compute_centrality(trips: DataFrame, zones: DataFrame) -> DataFrame:
    """Compute each zone's trip-weighted PageRank and its outbound and inbound trip counts."""
    edges = _build_flow_edges(trips, zones)
    return (
        graphs.pagerank(zones.select(col("location_id").alias("id")), edges)
        .join(_compute_weighted_degrees(edges), "id", "left")
        .fillna(0, ["out_trips", "in_trips"])
        .withColumnRenamed("id", "location_id")
    )


def find_fastest_paths(trips: DataFrame, zones: DataFrame) -> DataFrame:
    """Find shortest paths between zones, using each route's median duration as its edge weight."""
    seconds = period_index(trip_micros() + (SECOND - 1), SECOND).alias("seconds")
    median_durations = (
        add_cumulative_counts(
            _to_interzone_edges(trips).groupBy(*_EDGE_COLUMNS, seconds).count(),
            _EDGE_COLUMNS,
            "seconds",
        )
        .where(col("n") >= MIN_EDGE_TRIPS)
        .groupBy(*_EDGE_COLUMNS)
        .agg(discrete_percentile("seconds", 0.5).alias("weight"))
    )
    edges = materialize(
        filter_known_zones(median_durations, zones, *_EDGE_COLUMNS), "legs"
    )
    return (
        graphs.shortest_paths(edges)
        .join(edges, list(_EDGE_COLUMNS), "left")
        .select(*_EDGE_COLUMNS, "distance", "hops", "weight")
        .toDF(
            "from_location_id",
            "to_location_id",
            "travel_seconds",
            "legs",
            "direct_seconds",
        )
    )


def find_catchments(trips: DataFrame, zones: DataFrame) -> DataFrame:
    """Link each zone to its most frequent destination and return the connected components."""
    top_destinations = (
        _build_flow_edges(trips, zones)
        .groupBy(col("src").alias("id"))
        .agg(min_by("dst", struct(-col("weight"), "dst")).alias("successor"))
    )
    nodes = zones.select(col("location_id").alias("id"))
    successors = materialize(
        nodes.join(top_destinations, "id", "left"), "main-destinations"
    )
    return (
        successors.join(graphs.find_connected_components(successors), "id")
        .select("id", "successor", "basin", "size")
        .toDF("location_id", "main_destination", "catchment_id", "catchment_zones")
    )


def detect_communities(trips: DataFrame, zones: DataFrame) -> DataFrame:
    """Detect communities of zones by greedily optimizing the modularity of the trip graph.

    Communities are initialized from the boroughs, so modularity is never below that baseline.
    """
    edges = _build_flow_edges(trips, zones)
    degrees = _compute_weighted_degrees(edges)
    active_zones = degrees.join(zones, col("id") == col("location_id"))
    initial_communities = active_zones.select(
        "id", xxhash64("borough").alias("community")
    )
    return (
        graphs.refine_communities(edges, initial_communities)
        .join(degrees, "id")
        .select("id", "community", col("out_trips") + col("in_trips"))
        .toDF("location_id", "community_id", "trip_ends")
    )


def balance_route_matrix(
    trips: DataFrame, zones: DataFrame, month: date, passes: int
) -> DataFrame:
    """Scale the all-time origin-destination matrix to one month's pickup and dropoff totals.

    A single month is too sparse a sample to cover most routes. The balanced matrix matches that
    month's totals per zone while keeping the smoother route distribution of all months.
    """
    in_month = pickup_month() == month.replace(day=1)
    route_counts = (
        _as_edges(trips)
        .groupBy(*_EDGE_COLUMNS)
        .agg(count("*").alias("weight"), count_if(in_month).alias("target"))
    )
    return (
        graphs.fit_marginals(
            filter_known_zones(route_counts, zones, *_EDGE_COLUMNS), passes
        )
        .select(*_EDGE_COLUMNS, "weight", "target", "fitted")
        .toDF(*ROUTE_COLUMNS, "base_trips", "month_trips", "balanced_trips")
    )
