"""Connected components, computed locally on NumPy arrays or across the cluster by iterative graph contraction."""

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ratehouse.frames import broadcast_if_small, checkpoint_and_count

_STEPS_PER_ORDER = 4


def merge_labels(labels: np.ndarray, left: np.ndarray, right: np.ndarray) -> None:
    """Union each ``left``/``right`` node pair in place. On entry and exit, each label is its component's lowest node."""
    while len(left):
        left, right = labels[left], labels[right]
        is_unmerged = left != right
        left = left[is_unmerged]
        right = right[is_unmerged]
        np.minimum.at(labels, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(parent_labels := labels[labels], labels):
            labels[:] = parent_labels


def _relabel_nodes(
    df: DataFrame, column: str, mapping: DataFrame, mapping_size: int
) -> DataFrame:
    """Replace each node in ``column`` with its label in ``mapping``, leaving unmapped nodes unchanged."""
    lookup = broadcast_if_small(mapping.toDF("old", "new"), mapping_size)
    joined = df.join(lookup, F.col(column) == F.col("old"), "left")
    return joined.withColumn(column, F.coalesce("new", column)).drop("old", "new")


def find_connected_components(edges: DataFrame) -> DataFrame:
    """Return each integer ``node`` in ``edges`` (``a``, ``b``) with its component's representative node as ``label``.

    Each iteration maps every node to the minimum of itself and its neighbours, then relabels the edges. Nodes are
    ordered by value at first and by a reseeded hash every few iterations, so each iteration is expected to eliminate
    a constant fraction of them regardless of graph topology. Nodes are grouped with partial aggregation and joined
    to checkpointed rows, so no single task has to process all the edges of a high-degree node.
    """
    contractions = []
    while True:
        adjacency = edges.selectExpr("stack(2, a, b, b, a) as (node, other)")
        candidates = adjacency.select(
            "node", F.explode(F.array("node", "other")).alias("choice")
        )
        seed = len(contractions) // _STEPS_PER_ORDER
        sort_key = F.xxhash64("choice", F.lit(seed)) if seed else F.col("choice")
        contraction = checkpoint_and_count(
            candidates.groupBy("node").agg(F.min_by("choice", sort_key).alias("label"))
        )
        contractions.append(contraction)
        relabelled = _relabel_nodes(
            _relabel_nodes(edges, "a", *contraction), "b", *contraction
        ).filter("a != b")
        edges, n_edges = checkpoint_and_count(
            relabelled.selectExpr("least(a, b) as a", "greatest(a, b) as b").distinct()
        )
        if not n_edges:
            break
    labels, n_labels = contractions.pop()
    for mapping, mapping_size in reversed(contractions):
        labels = _relabel_nodes(mapping, "label", labels, n_labels)
        n_labels = mapping_size
    return labels
