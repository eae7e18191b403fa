"""Approximate maximum inner product search using one HNSW graph per shard.

Vectors are hash-partitioned into shards of bounded size, and each shard's graph is stored as one row of flat arrays.
Queries are replicated to every shard in blocks of bounded size. Candidates are rescored in double precision, and the
per-shard results are merged with a top-k that Spark also applies before the shuffle.

Vectors that are null, all zero, or contain a null or non-finite component are excluded as both queries and candidates.
Only vectors of the same dimension are compared. Rows with a null id are ignored, and identical rows are deduplicated.
"""

from collections.abc import Callable, Iterable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, GroupedData, Window
from pyspark.sql import functions as F

from ratehouse.frames import lookup_side
from ratehouse.llm.hnsw import NO_NODE, HnswGraph, HnswSettings
from ratehouse.llm.tasks import sizes_to_offsets, prepare_task_schema
from ratehouse.session import shuffle_partitions

SHARD_SIZE = 8192
QUERY_BLOCK_SIZE = 4096
SEARCH_WIDTH = 192

_SHARD_SCHEMA = pa.schema(
    {
        "n_dims": pa.int32(),
        "shard": pa.int64(),
        "vectors": pa.list_(pa.float64()),
        "neighbours": pa.list_(pa.int32()),
        "vec_ids": pa.list_(pa.int64()),
        "id_bounds": pa.list_(pa.int64()),
    }
)
_RESULT_SCHEMA = pa.schema(
    {"query_id": pa.int64(), "vec_id": pa.int64(), "score": pa.float64()}
)
# Each shard row is megabytes in size, so Parquet must check the row group size sooner than the default 100 rows.
_WRITE_OPTIONS = {
    "parquet.page.size.row.check.min": "1",
    "parquet.block.size": str(16 << 20),
}

CandidateGenerator = Callable[
    [np.ndarray, np.ndarray, np.ndarray], Iterable[np.ndarray]
]
"""Maps a shard's vectors, its flattened adjacency lists and a block of queries to candidate nodes for each query."""


@dataclass(frozen=True)
class VectorIndex:
    """Stored index shards. Node ``i`` represents the identical vectors ``vec_ids[id_bounds[i]:id_bounds[i + 1]]``."""

    shards: DataFrame
    settings: HnswSettings


def _assign_vector_groups(df: DataFrame, group_size: int) -> DataFrame:
    """Filter to valid vectors and hash each to a ``group``, out of ``n_groups`` for vectors of that dimension."""
    vectors = df.select(
        F.col("vec_id").cast("long"), F.col("embedding").cast("array<double>")
    ).dropna()
    is_finite = F.forall("embedding", lambda value: F.abs(value) < float("inf"))
    vectors = vectors.filter(
        is_finite & F.exists("embedding", lambda value: value != 0)
    )
    vectors = vectors.withColumn("n_dims", F.size("embedding"))
    n_groups = lookup_side(
        vectors.groupBy("n_dims").agg(
            F.ceil(F.count("*") / group_size).alias("n_groups")
        )
    )
    return vectors.join(n_groups, "n_dims").withColumn(
        "group", F.pmod(F.xxhash64("vec_id", "embedding"), "n_groups")
    )


def _to_matrix(table: pa.Table, column: str) -> np.ndarray:
    return (
        pc.list_flatten(table[column])
        .to_numpy()
        .reshape(-1, table["n_dims"][0].as_py())
    )


def _build_shard(table: pa.Table, settings: HnswSettings) -> pa.Table:
    unique_vectors, inverse = np.unique(
        _to_matrix(table, "embedding"), axis=0, return_inverse=True
    )
    node_ids = np.random.default_rng(0).permutation(len(unique_vectors))
    vectors = unique_vectors[np.argsort(node_ids)]
    nodes = node_ids[inverse]
    vec_ids = table["vec_id"].to_numpy()
    shard = {
        "n_dims": table["n_dims"][0].as_py(),
        "shard": table["group"][0].as_py(),
        "vectors": vectors.ravel(),
        "neighbours": HnswGraph(vectors, settings).neighbours,
        "vec_ids": vec_ids[np.lexsort((vec_ids, nodes))],
        "id_bounds": sizes_to_offsets(np.bincount(nodes)),
    }
    return pa.Table.from_pylist([shard], _SHARD_SCHEMA)


def _repartition_and_group(df: DataFrame, *keys: str) -> GroupedData:
    """Repartition explicitly before grouping so that Spark does not coalesce small but compute-heavy partitions."""
    return df.repartition(shuffle_partitions(df.sparkSession), *keys).groupBy(*keys)


def build_vector_index(
    df: DataFrame,
    path: str,
    shard_size: int = SHARD_SIZE,
    settings: HnswSettings = HnswSettings(),
) -> VectorIndex:
    """Index all valid ``vec_id`` and ``embedding`` rows and write the shards to ``path``, which must not exist."""
    groups = _repartition_and_group(
        _assign_vector_groups(df, shard_size).distinct(), "n_dims", "group"
    )
    shards = groups.applyInArrow(
        lambda group: _build_shard(group, settings),
        prepare_task_schema(df, _SHARD_SCHEMA),
    )
    shards.write.options(**_WRITE_OPTIONS).parquet(path)
    return VectorIndex(
        df.sparkSession.read.schema(shards.schema).parquet(path), settings
    )


def _search_shard(
    shard: pa.Table, block: pa.Table, get_candidates: CandidateGenerator, k: int
) -> pa.Table:
    if not (shard.num_rows and block.num_rows):
        return _RESULT_SCHEMA.empty_table()
    vectors = _to_matrix(shard, "vectors")
    queries = _to_matrix(block, "embedding")
    neighbours, vec_ids, offsets = (
        shard[name][0].values.to_numpy()
        for name in ("neighbours", "vec_ids", "id_bounds")
    )
    # Ties are broken by lowest id, so only a node's first k ids, excluding the query's own, can be in the top k.
    n_candidates = np.minimum(np.diff(offsets), k + 1)
    results = []
    for query_id, query, nodes in zip(
        block["vec_id"].to_numpy(),
        queries,
        get_candidates(vectors, neighbours, queries),
    ):
        nodes = nodes[nodes != NO_NODE]
        sizes = n_candidates[nodes]
        ids = vec_ids[
            np.repeat(offsets[nodes] - sizes_to_offsets(sizes)[:-1], sizes)
            + np.arange(sizes.sum())
        ]
        scores = np.repeat((vectors[nodes] * query).sum(axis=1), sizes)
        order = np.lexsort((ids, -scores))
        top_k = order[ids[order] != query_id][:k]
        results.append((np.full(len(top_k), query_id), ids[top_k], scores[top_k]))
    return pa.table(
        [np.concatenate(column) for column in zip(*results)], schema=_RESULT_SCHEMA
    )


def _search(
    index: VectorIndex,
    queries: DataFrame,
    get_candidates: CandidateGenerator,
    k: int,
    block_size: int,
) -> DataFrame:
    valid_queries = (
        _assign_vector_groups(queries, block_size)
        .distinct()
        .withColumnRenamed("group", "block")
    )
    n_blocks = lookup_side(valid_queries.select("n_dims", "n_groups").distinct())
    n_shards = lookup_side(
        index.shards.groupBy("n_dims").agg((F.max("shard") + 1).alias("n_shards"))
    )
    shards = index.shards.join(n_blocks, "n_dims").selectExpr(
        *_SHARD_SCHEMA.names, "explode(sequence(0, n_groups - 1)) as block"
    )
    blocks = valid_queries.join(n_shards, "n_dims").selectExpr(
        "n_dims",
        "explode(sequence(0, n_shards - 1)) as shard",
        "block",
        "vec_id",
        "embedding",
    )

    keys = "n_dims", "shard", "block"
    cogrouped = _repartition_and_group(shards, *keys).cogroup(
        _repartition_and_group(blocks, *keys)
    )
    results = cogrouped.applyInArrow(
        lambda shard, block: _search_shard(shard, block, get_candidates, k),
        prepare_task_schema(queries, _RESULT_SCHEMA),
    )
    rank = F.row_number().over(
        Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    )
    return results.select("query_id", rank.alias("rank"), "vec_id", "score").filter(
        F.col("rank") <= k
    )


def nearest_neighbours(
    index: VectorIndex,
    queries: DataFrame,
    k: int,
    beam_width: int = SEARCH_WIDTH,
    block_size: int = QUERY_BLOCK_SIZE,
) -> DataFrame:
    """Return each query's approximate top ``k`` as ``query_id``, ``rank`` (one-based), ``vec_id`` and ``score``.

    Queries also have ``vec_id`` and ``embedding`` columns, and rows with the query's own id are excluded. Ties are
    broken by lowest id. If a query has fewer than ``k`` candidates, all are returned. A larger ``beam_width`` increases
    both recall and cost.
    """
    settings, beam_width = index.settings, max(beam_width, k + 1)

    def get_candidates(
        vectors: np.ndarray, neighbours: np.ndarray, query_vectors: np.ndarray
    ) -> np.ndarray:
        return HnswGraph(vectors, settings, neighbours).search(
            query_vectors, beam_width
        )

    return _search(index, queries, get_candidates, k, block_size)


def exact_neighbours(
    index: VectorIndex, queries: DataFrame, k: int, block_size: int = QUERY_BLOCK_SIZE
) -> DataFrame:
    """Like ``nearest_neighbours``, but score every indexed vector by brute force. Intended for measuring recall."""
    return _search(
        index,
        queries,
        lambda vectors, _, block: [np.arange(len(vectors))] * len(block),
        k,
        block_size,
    )


def recall(approx_df: DataFrame, exact_df: DataFrame) -> float:
    """Return the fraction of exact neighbours that were retrieved, or 1 if there are no exact neighbours."""
    pairs = exact_df.select("query_id", "vec_id").join(
        approx_df, ["query_id", "vec_id"], "left"
    )
    return pairs.agg(
        F.coalesce(F.avg(F.col("rank").isNotNull().cast("int")), F.lit(1.0))
    ).first()[0]
