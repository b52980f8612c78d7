"""Connected components of a graph given as edges between ``doc_id`` and ``other``."""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, greatest, least, when

from flagfall.llm.frames import settled

EDGE_SCHEMA = "doc_id long, other long"


def build_star_edges(src_ids: np.ndarray, dst_ids: np.ndarray) -> pa.RecordBatch:
    """Reduce the edges to one per non-root id, pointing to the smallest id in its component."""
    ids, endpoints = np.unique(np.stack([src_ids, dst_ids]), return_inverse=True)
    roots = np.arange(len(ids))
    while np.any((endpoint_roots := roots[endpoints])[0] != endpoint_roots[1]):
        np.minimum.at(roots, endpoint_roots.max(axis=0), endpoint_roots.min(axis=0))
        while np.any(roots[roots] != roots):
            roots = roots[roots]
    is_non_root = ids[roots] != ids
    return pa.record_batch(
        {"doc_id": ids[is_non_root], "other": ids[roots[is_non_root]]}
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its other smaller neighbours to its smallest neighbour."""
    smaller = col("smaller")
    min_neighbour = F.min(smaller).over(Window.partitionBy("larger"))
    source = when(smaller == min_neighbour, col("larger")).otherwise(smaller)
    distinct_edges = edges.repartition("larger").distinct()
    return distinct_edges.select(source.alias("larger"), min_neighbour.alias("smaller"))


def _large_star(edges: DataFrame, nodes: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the smallest id in its neighbourhood."""
    joined = edges.join(nodes, col("smaller") == col("node"))
    return joined.select("larger", col("least").alias("smaller"))


def connected_components(input_edges: DataFrame) -> DataFrame:
    """Return each connected ``doc_id`` with its ``component``, the smallest id reachable from it.

    Alternates the small-star and large-star operations of Kiveris et al. (2014) until every
    component is a star. They never increase the edge count and converge in few iterations, even on
    long chains. A star's centre can be a hot key with most of the graph as larger neighbours, so
    its edges are only grouped in a partial aggregation and in a join that Spark can split on skew.
    Hubs in the input should be centred on their smallest id, as in :func:`build_star_edges`.
    """
    endpoints = greatest(*input_edges.columns).alias("larger"), least(
        *input_edges.columns
    ).alias("smaller")
    edges = input_edges.select(*endpoints).where("larger != smaller")
    node = col("node")
    neighbour = col("neighbour")
    min_id = least(node, F.min(neighbour))
    is_converged = (min_id == node) | (min_id == F.max(neighbour))
    while True:
        edges = settled(_small_star(edges), "links")
        symmetric_edges = edges.union(edges.select("smaller", "larger")).toDF(
            "node", "neighbour"
        )
        nodes = settled(
            symmetric_edges.groupBy(node).agg(
                min_id.alias("least"), is_converged.alias("is_done")
            ),
            "nodes",
        )
        if nodes.where("NOT is_done").isEmpty():
            return nodes.select(node.alias("doc_id"), col("least").alias("component"))
        edges = _large_star(edges, nodes)
