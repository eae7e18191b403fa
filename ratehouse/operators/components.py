"""Connected components of many independent graphs."""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ratehouse.frames import checkpoint_and_count, lookup_side

MAX_EDGES_PER_TASK = 1_000_000
_EDGES_PER_BATCH = 25_000


def connected_components(
    edges_df: DataFrame, max_edges_per_task: int = MAX_EDGES_PER_TASK, seed: int = 0
) -> DataFrame:
    """Return ``graph, node, component`` labels for the undirected edges ``graph, one_end, other_end``.

    Each component is identified by one of its nodes. A graph with up to ``max_edges_per_task`` edges is processed
    in a single task. Larger graphs are first contracted across the cluster, shrinking by a constant factor per
    iteration, until they fit.
    """
    edge_counts_df = edges_df.groupBy("graph").count()
    n_edges, max_edge_count = (
        edge_counts_df.agg(F.sum("count"), F.max("count")).fillna(0).first()
    )
    n_batches = n_edges // _EDGES_PER_BATCH + 1
    if max_edge_count <= max_edges_per_task:
        return _label_components_in_batches(edges_df, n_batches)

    large_df = lookup_side(
        edge_counts_df.filter(F.col("count") > max_edges_per_task).select("graph")
    )
    leaders_df, contracted_df = _contract_graph(
        edges_df.join(large_df, "graph", "left_semi"), seed
    )
    labels_df = connected_components(
        contracted_df, max_edges_per_task, seed + 1
    ).withColumnRenamed("node", "leader")
    expanded_df = leaders_df.join(labels_df, ["graph", "leader"], "left").select(
        "graph", "node", F.coalesce("component", "leader").alias("component")
    )
    return _label_components_in_batches(
        edges_df.join(large_df, "graph", "left_anti"), n_batches
    ).unionByName(expanded_df)


def _contract_graph(edges_df: DataFrame, seed: int) -> tuple[DataFrame, DataFrame]:
    """Merge nodes that share a leader. A node's leader has the lowest hash among the node and its neighbours.

    Returns the node-to-leader mapping and the remaining edges between leaders.
    """
    endpoint_cols = ("one_end", "other_end")
    candidates = [
        F.struct(F.xxhash64(c, F.lit(seed)).alias("rank"), F.col(c).alias("node"))
        for c in endpoint_cols
    ]
    ranked_df = edges_df.select(
        "graph",
        F.least(*candidates).alias("offer"),
        F.explode(F.array(*endpoint_cols)).alias("node"),
    )
    leaders_df, _ = checkpoint_and_count(
        ranked_df.groupBy("graph", "node").agg(F.min("offer")["node"].alias("leader"))
    )
    for endpoint_col in endpoint_cols:
        edges_df = edges_df.join(
            leaders_df.withColumnRenamed("node", endpoint_col), ["graph", endpoint_col]
        )
        edges_df = edges_df.drop(endpoint_col).withColumnRenamed("leader", endpoint_col)
    contracted_df = edges_df.filter(F.col("one_end") != F.col("other_end")).select(
        "graph",
        F.least(*endpoint_cols).alias("one_end"),
        F.greatest(*endpoint_cols).alias("other_end"),
    )
    return leaders_df, checkpoint_and_count(contracted_df.distinct())[0]


def _label_components_in_batches(edges_df: DataFrame, n_batches: int) -> DataFrame:
    """Label several whole graphs per UDF call, since the call overhead exceeds the cost of a small graph."""

    def label_batch(batch: pa.Table) -> pa.Table:
        """Run union-find: link each root to its lowest adjacent root and compress paths until no edge spans trees."""
        graphs = pa.concat_arrays(batch["graph"].chunks * 2).dictionary_encode()
        endpoints = pa.concat_arrays(
            batch["one_end"].chunks + batch["other_end"].chunks
        ).dictionary_encode()
        node_names = endpoints.dictionary
        endpoint_keys = (
            graphs.indices.to_numpy().astype("int64") * len(node_names)
            + endpoints.indices.to_numpy()
        )
        node_keys, endpoint_indices = np.unique(endpoint_keys, return_inverse=True)

        src, dst = np.split(endpoint_indices, 2)
        root = np.arange(len(node_keys))
        while not np.array_equal(root[src], root[dst]):
            np.minimum.at(
                root, np.maximum(root[src], root[dst]), np.minimum(root[src], root[dst])
            )
            while not np.array_equal(root, root[root]):
                root = root[root]

        graph_indices, name_indices = np.divmod(node_keys, len(node_names))
        nodes = node_names.take(name_indices)
        return pa.table(
            {
                "graph": graphs.dictionary.take(graph_indices),
                "node": nodes,
                "component": nodes.take(root),
            }
        )

    graph_type, node_type = (
        edges_df.schema[name].dataType.simpleString() for name in ("graph", "one_end")
    )
    schema = f"graph {graph_type}, node {node_type}, component {node_type}"
    return edges_df.groupBy(F.pmod(F.xxhash64("graph"), F.lit(n_batches))).applyInArrow(
        label_batch, schema
    )
