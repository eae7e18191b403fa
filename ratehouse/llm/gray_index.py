"""An exact Hamming-distance self-join of 64-bit fingerprints using a Gray-order hierarchical index.

Fingerprints adjacent in Gray order share many bits. Consecutive fingerprints are grouped into nodes that store
their common bits, consecutive nodes are grouped into parents, and a search prunes a subtree as soon as the
accumulated distance exceeds the threshold (Tang et al., EDBT 2015). Levels above a page of fingerprints are
DataFrames traversed with joins; levels within a page are arrays traversed inside a task.

With a single sort order, most upper-level nodes would be too close to each other to prune. The bits are therefore
split into blocks, with one sort order for each combination of a few blocks as the leading *key*. Fingerprints within
the threshold match exactly on at least one key, so each sort order only needs to find the pairs that match on its
key. Page size is fixed regardless of key skew.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import combinations
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ratehouse.frames import written
from ratehouse.llm.components import merge_labels
from ratehouse.llm.tasks import map_partitions

_SIGN_BIT = -(1 << 63)
_TREE_FANOUT = 4
_PROBE_BATCH_SIZE = 256
_PAGE_SCHEMA = pa.schema(
    {name: pa.int64() for name in ("key_mask", "part", "page", "in_all", "in_any")}
    | {"members": pa.binary()}
)
_EDGE_SCHEMA = pa.schema({"a": pa.int64(), "b": pa.int64()})


@dataclass(frozen=True)
class IndexLayout:
    """Index tuning parameters, which affect performance but never results.

    Each additional key block multiplies the number of sort orders and lengthens their keys: at distance 4, two
    blocks give 15 sort orders with 21-bit keys, and three give 35 with 27-bit keys.
    """

    key_blocks: int = 2
    page_size: int = 4096
    fanout: int = 64


def key_masks(max_distance: int, key_blocks: int) -> list[int]:
    """Return signed bit masks such that any set of ``max_distance`` bits is disjoint from at least one mask."""
    n_blocks = max_distance + key_blocks
    blocks = [
        (1 << 64 * (block + 1) // n_blocks) - (1 << 64 * block // n_blocks)
        for block in range(n_blocks)
    ]
    return (
        np.array(
            [sum(subset) for subset in combinations(blocks, key_blocks)], np.uint64
        )
        .view(np.int64)
        .tolist()
    )


def with_gray_ranks(df: DataFrame, *columns: str) -> DataFrame:
    """Replace each 64-bit column with its reflected Gray code rank, minus 2^63 so it sorts correctly as signed."""
    for shift in (1, 2, 4, 8, 16, 32):
        df = df.withColumns(
            {
                name: F.col(name).bitwiseXOR(F.shiftrightunsigned(name, shift))
                for name in columns
            }
        )
    return df.withColumns(
        {name: F.col(name).bitwiseXOR(F.lit(_SIGN_BIT)) for name in columns}
    )


def gray_code(rank: Column) -> Column:
    """Convert a rank from ``with_gray_ranks`` back to the original 64-bit value."""
    unsigned = rank.bitwiseXOR(F.lit(_SIGN_BIT))
    return unsigned.bitwiseXOR(F.shiftrightunsigned(unsigned, 1))


class _TreeLevel(NamedTuple):
    """Nodes covering ``width`` members each. ``mask`` marks the bits constant within a node but not its parent."""

    width: int
    mask: np.ndarray
    pattern: np.ndarray


class GrayTree:
    """An in-memory index over one page of unsigned fingerprints sorted in Gray order."""

    def __init__(self, members: np.ndarray):
        widths = [1]
        while widths[-1] < len(members):
            widths.append(widths[-1] * _TREE_FANOUT)
        self.size = len(members)
        self.levels: list[_TreeLevel] = []
        parent_shared_bits = np.zeros(1, np.uint64)
        for width in reversed(widths):
            starts = np.arange(0, len(members), width)
            in_all = np.bitwise_and.reduceat(members, starts)
            shared_bits = ~(in_all ^ np.bitwise_or.reduceat(members, starts))
            mask = (
                shared_bits
                & ~parent_shared_bits[np.arange(len(starts)) // _TREE_FANOUT]
            )
            self.levels.append(_TreeLevel(width, mask, in_all & mask))
            parent_shared_bits = shared_bits

    def search(
        self,
        probes: np.ndarray,
        probe_labels: np.ndarray,
        labels: np.ndarray,
        key_mask: np.uint64,
        max_distance: int,
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the indices of (probe, member) pairs within ``max_distance`` with equal keys and different labels.

        Nodes whose members all have the probe's label are also pruned, which avoids pairwise comparisons within an
        already connected cluster of near-duplicates.
        """
        probe = np.arange(len(probes))
        node = np.zeros_like(probe)
        distance = np.zeros(len(probes), np.uint8)
        label_runs = np.cumsum(np.diff(labels, prepend=labels[0]) != 0)
        for width, mask, pattern in self.levels:
            children = node[:, None] * _TREE_FANOUT + np.arange(_TREE_FANOUT)
            diff_bits = (
                probes[probe, None] ^ pattern.take(children, mode="clip")
            ) & mask.take(children, mode="clip")
            child_distance = distance[:, None] + np.bitwise_count(diff_bits)
            is_candidate = (
                (child_distance <= max_distance)
                & (diff_bits & key_mask == 0)
                & (children < len(mask))
            )
            probe = probe[np.nonzero(is_candidate)[0]]
            node = children[is_candidate]
            distance = child_distance[is_candidate]

            start = node * width
            has_mixed_labels = label_runs[start] != label_runs.take(
                start + width - 1, mode="clip"
            )
            is_unmerged = has_mixed_labels | (labels[start] != probe_labels[probe])
            probe = probe[is_unmerged]
            node = node[is_unmerged]
            distance = distance[is_unmerged]
            if not len(probe):
                break
        return probe, node


def _find_spanning_edges(
    page: np.ndarray, probe_page: np.ndarray, key_mask: np.uint64, max_distance: int
) -> list[np.ndarray]:
    """Match the fingerprints of ``probe_page`` against ``page``, or self-join ``page`` if ``probe_page`` is empty.

    Returns one edge between each component's minimum fingerprint and each of its other fingerprints.
    """
    tree = GrayTree(page)
    nodes = np.concatenate([page, probe_page])
    labels = np.arange(len(nodes))
    for start in range(
        len(page) if len(probe_page) else 0, len(nodes), _PROBE_BATCH_SIZE
    ):
        batch = slice(start, start + _PROBE_BATCH_SIZE)
        probe, member = tree.search(
            nodes[batch], labels[batch], labels[: len(page)], key_mask, max_distance
        )
        merge_labels(labels, start + probe, member)
    signed = nodes.view(np.int64)
    component_min = signed.copy()
    np.minimum.at(component_min, labels, signed)
    has_edge = component_min[labels] != signed
    return [component_min[labels[has_edge]], signed[has_edge]]


def _build_pages(
    fingerprints: DataFrame, masks: list[int], page_size: int
) -> DataFrame:
    """Sort the fingerprints once per key and split each sort order into pages. They are shuffled as Gray ranks."""

    def split_pages(batches: Iterator[pa.RecordBatch]) -> Iterator[np.ndarray]:
        pending = np.empty((2, 0), np.int64)
        for batch in batches:
            pending = np.hstack(
                [pending, [column.to_numpy() for column in batch.columns]]
            )
            while (
                size := min(
                    page_size, pending[0].searchsorted(pending[0, 0], side="right")
                )
            ) < pending.shape[1]:
                page, pending = np.hsplit(pending, [size])
                yield page
        if pending.size:
            yield pending

    def build_page_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[list]:
        for page_number, (page_masks, members) in enumerate(split_pages(batches)):
            page_key = page_masks[0], TaskContext.get().partitionId(), page_number
            bit_summary = np.bitwise_and.reduce(members), np.bitwise_or.reduce(members)
            yield [[value] for value in (*page_key, *bit_summary, members.tobytes())]

    exploded = fingerprints.select(
        F.explode(F.lit(masks).cast("array<bigint>")).alias("key_mask"), "fingerprint"
    )
    keyed = exploded.selectExpr(
        "key_mask", "fingerprint & key_mask as key", "fingerprint as rank"
    )
    ordered = with_gray_ranks(keyed, "key", "rank").orderBy("key_mask", "key", "rank")
    return map_partitions(
        ordered.select("key_mask", gray_code(F.col("rank")).alias("member")),
        build_page_rows,
        _PAGE_SCHEMA,
    )


def _find_candidate_page_pairs(
    pages: DataFrame, n_page_numbers: int, max_distance: int, fanout: int
) -> DataFrame:
    """Traverse each sort order's tree top-down to find page pairs (``a`` <= ``b``) that may contain near-duplicates."""
    widths = [1]
    while widths[-1] * fanout < n_page_numbers:
        widths.append(widths[-1] * fanout)
    diff_bits = "(x.in_all & ~y.in_any | y.in_all & ~x.in_any)"
    is_candidate = f"x.node <= y.node and {diff_bits} & key_mask = 0 and bit_count({diff_bits}) <= {max_distance}"
    pairs = None
    for width in reversed(widths):
        nodes = pages.groupBy("key_mask", F.expr(f"number div {width} as node")).agg(
            F.bit_and("in_all").alias("in_all"), F.bit_or("in_any").alias("in_any")
        )
        nodes_by_parent = nodes.groupBy("key_mask", F.expr(f"node div {fanout}")).agg(
            F.collect_list(F.struct("node", "in_all", "in_any"))
        )
        left = nodes_by_parent.toDF("key_mask", "a", "xs")
        right = nodes_by_parent.toDF("key_mask", "b", "ys")
        if pairs is None:
            parents = left.withColumn("ys", F.col("xs"))
        else:
            parents = pairs.join(left, ["key_mask", "a"]).join(right, ["key_mask", "b"])
        children = parents.withColumn("x", F.explode("xs")).withColumn(
            "y", F.explode("ys")
        )
        pairs = children.filter(is_candidate).selectExpr(
            "key_mask", "x.node as a", "y.node as b"
        )
    return pairs


def find_near_duplicate_edges(
    fingerprints: DataFrame, max_distance: int, layout: IndexLayout = IndexLayout()
) -> DataFrame:
    """Return edges (``a``, ``b``) with the same connectivity as all distinct fingerprint pairs within ``max_distance``.

    Each page pair emits a spanning forest of its matches, so the edge count is linear in the size of a cluster.
    """
    pages = written(
        _build_pages(
            fingerprints, key_masks(max_distance, layout.key_blocks), layout.page_size
        ),
        "gray-pages",
    )
    n_partitions, pages_per_partition = pages.agg(
        *[F.zeroifnull(F.max(name)) + 1 for name in ("part", "page")]
    ).first()
    pages = pages.withColumn(
        "number", F.col("part") * pages_per_partition + F.col("page")
    )

    def find_partition_edges(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[list[np.ndarray]]:
        for batch in batches:
            for row in batch.to_pylist():
                page, probe_page = (
                    np.frombuffer(row[name] or b"", np.uint64)
                    for name in ("page", "other")
                )
                yield _find_spanning_edges(
                    page,
                    probe_page,
                    np.int64(row["key_mask"]).view(np.uint64),
                    max_distance,
                )

    members = pages.select("number", "members")
    pairs = _find_candidate_page_pairs(
        pages, n_partitions * pages_per_partition, max_distance, layout.fanout
    )
    pairs = pairs.join(members.toDF("a", "page"), "a").join(
        members.toDF("b", "other"), "b"
    )
    search_inputs = pairs.selectExpr(
        "key_mask", "page", "if(a = b, null, other) as other"
    )
    return written(
        map_partitions(search_inputs, find_partition_edges, _EDGE_SCHEMA).distinct(),
        "close-links",
    )
