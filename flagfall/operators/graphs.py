"""Iterative algorithms on weighted graphs, implemented with joins and aggregations.

Nodes have an integer ``id``. Edges have ``src``, ``dst`` and ``weight``, with one row per pair.
Both are read in every iteration and should be materialized. State is checkpointed between
iterations to truncate lineage, so losing an executor recomputes at most one iteration.
"""

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    call_function,
    coalesce,
    col,
    count,
    explode,
    least,
    lit,
    struct,
    try_divide,
    when,
    zeroifnull,
)

from flagfall.functions.numbers import collect_scalar
from flagfall.sources.scratch import materialize

# Number of cheap steps to chain into one job before materializing.
_STEPS_PER_JOB = 8


def _build_transition_matrix(
    nodes: DataFrame, edges: DataFrame, num_nodes: int, damping: float
) -> DataFrame:
    """Build the PageRank transition matrix, with probabilities in the ``chance`` column.

    Teleports go through a virtual node with a null id, which needs two transitions per node instead
    of one per pair of nodes. The virtual node has a self-loop to keep the random walk aperiodic.
    """
    virtual_node = lit(None).cast("long")
    out_weights = edges.groupBy("src").agg(F.sum("weight").alias("leaving"))
    edge_transitions = edges.join(out_weights, "src").select(
        "src", "dst", (damping * col("weight") / col("leaving")).alias("chance")
    )
    to_virtual_node = nodes.join(out_weights, col("id") == col("src"), "left").select(
        "id", virtual_node, when(col("leaving").isNull(), 1.0).otherwise(1 - damping)
    )
    self_loop_prob = 1 - damping
    from_virtual_node = nodes.select(
        virtual_node, "id", lit((1 - self_loop_prob) / num_nodes)
    )
    self_loop = nodes.sparkSession.range(1, numPartitions=1).select(
        virtual_node, virtual_node, lit(self_loop_prob)
    )
    return (
        edge_transitions.union(to_virtual_node)
        .union(from_virtual_node)
        .union(self_loop)
    )


def pagerank(
    nodes: DataFrame, edges: DataFrame, damping: float = 0.85, tolerance: float = 1e-10
) -> DataFrame:
    """Compute each node's weighted PageRank ``score``. Dangling nodes always teleport.

    Iterates until the L1 change in scores over one step is at most ``tolerance``.
    """
    num_nodes = max(nodes.count(), 1)
    transitions = materialize(
        _build_transition_matrix(nodes, edges, num_nodes, damping), "surfer-moves"
    )

    def compute_contributions(scores: DataFrame) -> DataFrame:
        return scores.join(transitions, col("id").eqNullSafe(col("src"))).select(
            col("dst").alias("id"), (col("score") * col("chance")).alias("score")
        )

    scores, delta = nodes.select("id", lit(1 / num_nodes).alias("score")), math.inf
    while delta > tolerance:
        for _ in range(_STEPS_PER_JOB - 1):
            scores = (
                compute_contributions(scores)
                .groupBy("id")
                .agg(F.sum("score").alias("score"))
            )
        previous_scores = scores.withColumnRenamed("score", "before")
        updated_scores = (
            compute_contributions(scores)
            .unionByName(previous_scores, allowMissingColumns=True)
            .groupBy("id")
            .agg(F.sum("score").alias("score"), F.sum("before").alias("before"))
        )
        scores = materialize(updated_scores, "pagerank")
        delta = collect_scalar(scores, F.sum(F.abs(col("score") - col("before"))))

    scores = scores.dropna(subset="id")
    return scores.select(
        "id", (col("score") / collect_scalar(scores, F.sum("score"))).alias("score")
    )


def shortest_paths(edges: DataFrame) -> DataFrame:
    """Compute the shortest ``distance`` between all connected pairs of distinct nodes.

    ``hops`` is the minimum edge count among the shortest paths. Weights must be positive integers.
    Only the paths that improved in one iteration are extended in the next.
    """
    # Pack (distance, hops) into one sortable integer so that ``min`` can use hash aggregation.
    hop_limit = edges.select("src").distinct().count() + 2
    edge_costs = edges.select(
        "src", "dst", (col("weight") * hop_limit + 1).alias("cost")
    )
    next_edges = edge_costs.toDF("dst", "next", "next_cost")
    paths = edge_costs.withColumn("is_new", lit(True))
    while not paths.where("is_new").isEmpty():
        candidate_paths = (
            paths.where("is_new")
            .join(next_edges, "dst")
            .where(col("src") != col("next"))
            .select(
                "src", "next", col("cost") + col("next_cost"), lit(None).cast("long")
            )
        )
        best_paths = (
            paths.select("src", "dst", "cost", col("cost").alias("known"))
            .union(candidate_paths)
            .groupBy("src", "dst")
            .agg(
                F.min("cost").alias("cost"),
                (~F.min("cost").eqNullSafe(F.min("known"))).alias("is_new"),
            )
        )
        paths = materialize(best_paths, "shortest-paths")
    return paths.select(
        "src",
        "dst",
        call_function("div", col("cost"), lit(hop_limit)).alias("distance"),
        (col("cost") % hop_limit).alias("hops"),
    )


def relabel_by_min_id(assignments: DataFrame, group_column: str) -> DataFrame:
    """Replace ``group_column`` with the group's minimum ``id``, and add the group's ``size``."""
    group_stats = assignments.groupBy(group_column).agg(
        F.min("id").alias("least"), count("*").alias("size")
    )
    return (
        assignments.join(group_stats, group_column)
        .withColumn(group_column, col("least"))
        .drop("least")
    )


def find_connected_components(successors: DataFrame) -> DataFrame:
    """Find the connected components of a graph where each ``id`` has at most one ``successor``.

    Every walk ends in its component's only cycle. Pointer jumping doubles the walk length in each
    iteration, so the cycle is found in O(log n) iterations regardless of chain length.
    Returns each ``id`` with its component's minimum id (``basin``) and ``size``.
    """
    walks = successors.select(
        "id", coalesce("successor", "id").alias("ahead"), col("id").alias("least")
    )
    # One extra doubling after covering all nodes ensures each walk's second half starts on the cycle.
    for _ in range(successors.count().bit_length() + 1):
        second_half = walks.select("id", "ahead", "least").toDF(
            "ahead", "beyond", "basin"
        )
        doubled_walks = (
            walks.drop("basin")
            .join(second_half, "ahead")
            .withColumns({"ahead": col("beyond"), "least": least("least", "basin")})
        )
        walks = materialize(doubled_walks.drop("beyond"), "walks")
    return relabel_by_min_id(walks.select("id", "basin"), "basin")


def _modularity_gains(
    undirected_edges: DataFrame, assignments: DataFrame, total_weight: float
) -> DataFrame:
    """Compute the exact modularity ``gain`` of moving a node from community ``source`` to an
    adjacent community ``target``. A null ``node`` represents merging the whole community.
    """
    source = col("source")
    target = col("target")
    weight = col("weight")
    community_edges = materialize(
        undirected_edges.join(assignments.toDF("src", "source"), "src")
        .join(assignments.toDF("dst", "target"), "dst")
        .groupBy("src", source, target)
        .agg(F.sum(weight).alias("weight"))
        .select(explode(array("src", lit(None))).alias("node"), source, target, weight)
        .groupBy("node", source, target)
        .agg((F.sum(weight) / total_weight).alias("weight")),
        "community-ties",
    )
    community_volumes = (
        community_edges.where(col("node").isNull()).groupBy(source).agg(F.sum(weight))
    )
    node_window = Window.partitionBy("node", source)
    lost_weight = when((source == target) & col("node").isNotNull(), weight).otherwise(
        0.0
    )
    volume = F.sum(weight).over(node_window)
    expected_delta = volume * (col("target_volume") - col("source_volume") + volume)
    return (
        community_edges.join(
            community_volumes.toDF("source", "source_volume"), "source"
        )
        .join(community_volumes.toDF("target", "target_volume"), "target")
        .withColumn(
            "gain", 2 * (weight - F.sum(lost_weight).over(node_window) - expected_delta)
        )
        .where(source != target)
        .select("gain", "node", source, target)
    )


def refine_communities(
    edges: DataFrame, assignments: DataFrame, min_gain: float = 1e-3
) -> DataFrame:
    """Refine (``id``, ``community``) assignments by greedily moving nodes and merging communities.

    Stops when no move raises modularity by more than ``min_gain``. Each iteration applies only the
    moves that are best for both their source and target community. These cannot conflict, so
    modularity increases monotonically. Edges are treated as undirected and must not be self-loops.
    """
    undirected_edges = edges.select("src", "dst", "weight").union(
        edges.select("dst", "src", "weight")
    )
    total_weight = collect_scalar(undirected_edges, F.sum("weight"))
    assignments = assignments.select("id", "community")
    while True:
        assignments = materialize(assignments, "communities")
        mutual_best_moves = (
            _modularity_gains(undirected_edges, assignments, total_weight)
            .where(col("gain") > min_gain)
            .withColumn("change", struct("*"))
            .withColumn("side", explode(array("source", "target")))
            .groupBy("side")
            .agg(F.max("change").alias("change"))
            .groupBy("change")
            .count()
            .where(col("count") == 2)
            .select(
                "change.node", col("change.source").alias("community"), "change.target"
            )
        )
        moves = materialize(mutual_best_moves, "community-changes")
        if moves.isEmpty():
            return relabel_by_min_id(assignments, "community")
        should_move = col("node").isNull() | (col("node") == col("id"))
        assignments = assignments.join(moves, "community", "left").select(
            "id",
            coalesce(when(should_move, col("target")), "community").alias("community"),
        )


def fit_marginals(matrix: DataFrame, passes: int) -> DataFrame:
    """Run iterative proportional fitting on a sparse matrix with rows ``src`` and columns ``dst``.

    Adds ``fitted``: ``weight`` alternately rescaled to match the row sums, then the column sums,
    of ``target``. Each window partition holds only one row or column of the matrix.
    """
    windows = {axis: Window.partitionBy(axis) for axis in ("src", "dst")}
    target_marginals = {
        f"{axis}_goal": F.sum("target").over(window) for axis, window in windows.items()
    }
    matrix = matrix.withColumns(
        {**target_marginals, "fitted": col("weight").cast("double")}
    )
    for step, axis in enumerate(list(windows) * passes, start=1):
        share = try_divide("fitted", F.sum("fitted").over(windows[axis]))
        matrix = matrix.withColumn("fitted", zeroifnull(share * col(f"{axis}_goal")))
        if step % _STEPS_PER_JOB == 0:
            matrix = materialize(matrix, "fitted-cells")
    return matrix.drop(*target_marginals)
