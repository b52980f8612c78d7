"""Compare the graph jobs with dense, single-machine reference implementations."""

import random
from collections import Counter, defaultdict
from itertools import combinations, pairwise

import numpy as np
import pytest

from flagfall.network import queries
from flagfall.operators import graphs
from flagfall.schemas import LONG, build_schema
from tests.support import (
    assert_same_rows,
    make_df,
    query_valid_trips,
    run_sql,
    to_tuples,
)

Edges = dict[tuple[int, int], int]

KNOWN_ROUTES_SQL = """
    SELECT pickup_location_id, dropoff_location_id, {measures}
    FROM trips
    WHERE pickup_location_id IN (SELECT LocationID FROM taxi_zone_lookup)
        AND dropoff_location_id IN (SELECT LocationID FROM taxi_zone_lookup)
    GROUP BY ALL
"""


def make_long_df(spark, rows, *columns: str):
    schema = build_schema(**dict.fromkeys(columns, LONG))
    return make_df(spark, [dict(zip(columns, row)) for row in rows], schema)


def make_edges_df(spark, edges: Edges):
    return make_long_df(
        spark,
        [(*edge, weight) for edge, weight in edges.items()],
        "src",
        "dst",
        "weight",
    )


def get_zone_boroughs(dataset: str) -> dict[int, str | None]:
    return dict(
        to_tuples(run_sql(dataset, "SELECT LocationID, Borough FROM taxi_zone_lookup"))
    )


def get_inter_zone_edges(dataset: str, measure: str = "count(*)") -> dict:
    routes = to_tuples(
        query_valid_trips(dataset, KNOWN_ROUTES_SQL.format(measures=measure))
    )
    return {(src, dst): value for src, dst, value in routes if src != dst}


def stationary_scores(nodes: list[int], edges: Edges) -> dict[int, float]:
    num_nodes = len(nodes)
    node_index = {node: index for index, node in enumerate(nodes)}
    weights = np.zeros((num_nodes, num_nodes))
    for (src, dst), weight in edges.items():
        weights[node_index[src], node_index[dst]] = weight
    weights[weights.sum(axis=1) == 0] = 1
    transition = weights / weights.sum(axis=1, keepdims=True)
    scores = np.linalg.solve(
        np.eye(num_nodes) - 0.85 * transition.T, np.full(num_nodes, 0.15 / num_nodes)
    )
    return dict(zip(nodes, scores.tolist()))


def all_shortest_paths(edges: Edges) -> list[tuple]:
    nodes = sorted({node for edge in edges for node in edge})
    distance, hops = np.full((2, len(nodes), len(nodes)), np.inf)
    for (src, dst), weight in edges.items():
        cell = nodes.index(src), nodes.index(dst)
        distance[cell], hops[cell] = weight, 1
    for via in range(len(nodes)):
        via_distance, via_hops = (
            matrix[:, via, None] + matrix[via] for matrix in (distance, hops)
        )
        improved = (via_distance < distance) | (
            (via_distance == distance) & (via_hops < hops)
        )
        distance, hops = np.where(improved, via_distance, distance), np.where(
            improved, via_hops, hops
        )
    return [
        (nodes[src], nodes[dst], int(distance[src, dst]), int(hops[src, dst]))
        for src, dst in np.argwhere(np.isfinite(distance))
        if src != dst
    ]


def components(successors: dict[int, int | None]) -> dict[int, set[int]]:
    component_by_node = {node: {node} for node in successors}
    for node, successor in successors.items():
        if successor is not None:
            merged = component_by_node[node] | component_by_node[successor]
            component_by_node |= dict.fromkeys(merged, merged)
    return component_by_node


class Modularity:
    def __init__(self, edges: Edges):
        self.nodes = sorted({node for edge in edges for node in edge})
        adjacency = np.zeros((len(self.nodes), len(self.nodes)))
        for (src, dst), weight in edges.items():
            adjacency[self.nodes.index(src), self.nodes.index(dst)] = weight
        adjacency = (adjacency + adjacency.T) / (2 * adjacency.sum())
        self.surplus = adjacency - np.outer(
            adjacency.sum(axis=0), adjacency.sum(axis=0)
        )

    def of(self, membership: dict) -> float:
        labels = np.unique(
            [repr(membership[node]) for node in self.nodes], return_inverse=True
        )[1]
        return self.surplus[labels[:, None] == labels].sum()

    def best_change(self, membership: dict[int, int]) -> float:
        """Return the largest modularity gain from moving one node or merging two communities."""
        labels = set(membership.values())
        moves = [membership | {node: label} for node in membership for label in labels]
        merges = [
            {
                node: target if label == source else label
                for node, label in membership.items()
            }
            for target, source in combinations(labels, 2)
        ]
        return max(map(self.of, moves + merges)) - self.of(membership)


def test_zone_pagerank_matches_stationary_distribution(spark, dataset):
    flows = get_inter_zone_edges(dataset)
    outbound_trips = Counter()
    inbound_trips = Counter()
    for (src, dst), trips in flows.items():
        outbound_trips[src] += trips
        inbound_trips[dst] += trips
    scores = stationary_scores(list(get_zone_boroughs(dataset)), flows)
    expected = [
        (zone, score, outbound_trips[zone], inbound_trips[zone])
        for zone, score in scores.items()
    ]
    assert_same_rows(queries.zone_pagerank(spark, dataset), expected)


@pytest.mark.parametrize(
    "edges", [{}, {(1, 2): 1, (2, 1): 5, (3, 1): 2}], ids=["none", "cycle"]
)
def test_pagerank_converges_on_degenerate_graphs(spark, edges):
    nodes = [1, 2, 3, 4]
    scores_df = graphs.pagerank(
        make_long_df(spark, zip(nodes), "id"), make_edges_df(spark, edges)
    )
    assert_same_rows(scores_df, stationary_scores(nodes, edges).items())


def test_fastest_paths_use_median_durations_as_edge_weights(spark, dataset):
    seconds_sql = (
        "(epoch_us(dropoff_datetime) - epoch_us(pickup_datetime) + 999999) // 1000000"
    )
    median_durations = {
        route: sorted(durations)[(len(durations) - 1) // 2]
        for route, durations in get_inter_zone_edges(
            dataset, f"list({seconds_sql})"
        ).items()
        if len(durations) >= 3
    }
    expected = [
        (*path, median_durations.get(path[:2]))
        for path in all_shortest_paths(median_durations)
    ]
    assert_same_rows(queries.zone_fastest_paths(spark, dataset), expected)


def test_shortest_paths_break_ties_by_fewest_hops(spark):
    edges = dict.fromkeys(pairwise(range(-3, 7)), 1) | {
        (-3, 0): 3,
        (1, 5): 9,
        (6, -3): 2**40,
    }
    assert_same_rows(
        graphs.shortest_paths(make_edges_df(spark, edges)), all_shortest_paths(edges)
    )


def test_catchments_are_components_of_top_destination_graph(spark, dataset):
    top_destination = dict.fromkeys(get_zone_boroughs(dataset))
    flows = get_inter_zone_edges(dataset)
    top_destination |= sorted(flows, key=lambda route: (flows[route], -route[1]))
    expected = [
        (zone, top_destination[zone], min(zones), len(zones))
        for zone, zones in components(top_destination).items()
    ]
    assert_same_rows(queries.zone_catchments(spark, dataset), expected)


def test_connected_components_span_long_chains_and_cycles(spark):
    nodes = random.Random(3).sample(range(-50, 50), 70)
    chain, cycle = nodes[:33], nodes[33:69]
    successors = (
        dict.fromkeys(nodes)
        | dict(pairwise(chain))
        | dict(pairwise([*cycle, cycle[5]]))
    )
    expected = [
        (node, min(members), len(members))
        for node, members in components(successors).items()
    ]
    actual_df = graphs.find_connected_components(
        make_long_df(spark, successors.items(), "id", "successor")
    )
    assert_same_rows(actual_df.select("id", "basin", "size"), expected)


def test_community_modularity_meets_borough_baseline_and_is_locally_optimal(
    spark, dataset
):
    flows = get_inter_zone_edges(dataset)
    endpoint_counts = Counter()
    members = defaultdict(list)
    for route, trips in flows.items():
        endpoint_counts.update(dict.fromkeys(route, trips))
    rows = to_tuples(queries.zone_communities(spark, dataset))
    assert sorted((zone, count) for zone, _, count in rows) == sorted(
        endpoint_counts.items()
    )

    membership = {zone: label for zone, label, _ in rows}
    modularity = Modularity(flows)
    for zone, label in membership.items():
        members[label].append(zone)
    assert all(label == min(zones) for label, zones in members.items())
    assert modularity.of(membership) >= modularity.of(get_zone_boroughs(dataset)) - 1e-9
    assert modularity.best_change(membership) <= 1e-3


def test_communities_recover_two_loosely_linked_cliques(spark):
    clique_edges = [*combinations(range(4), 2), *combinations(range(4, 8), 2)]
    edges_df = make_edges_df(spark, dict.fromkeys(clique_edges, 10) | {(3, 4): 1})
    singletons_df = make_long_df(spark, zip(range(8), range(8)), "id", "community")
    actual_df = graphs.refine_communities(edges_df, singletons_df).select(
        "id", "community"
    )
    assert_same_rows(actual_df, [(node, node // 4 * 4) for node in range(8)])


def test_matrix_balancing_matches_iterative_proportional_fitting(spark, dataset):
    measures = (
        "count(*), count(*) FILTER (strftime(pickup_datetime, '%Y-%m') = '2024-02')"
    )
    cells = query_valid_trips(
        dataset, KNOWN_ROUTES_SQL.format(measures=measures)
    ).to_pandas()
    cells.columns = ["src", "dst", "base", "month"]
    cells["fitted"] = cells["base"].astype(float)
    for axis in ["src", "dst"] * 20:
        marginals = cells.groupby(axis)[["month", "fitted"]].transform("sum")
        cells["fitted"] = (
            cells["fitted"] * marginals["month"] / marginals["fitted"]
        ).fillna(0.0)
    assert_same_rows(
        queries.route_matrix_balancing(spark, dataset), cells.itertuples(index=False)
    )
