"""Tests for nearest neighbour search, measuring recall against brute force."""

from pathlib import Path

import numpy as np
import pyarrow.parquet as pq
import pytest

from ratehouse.llm.hnsw import HnswGraph, HnswSettings
from ratehouse.llm.neighbours import (
    SEARCH_WIDTH,
    build_vector_index,
    exact_neighbours,
    nearest_neighbours,
    recall,
)
from ratehouse.llm.queries import embedding_neighbours
from tests.llm.texts import add_conflicting_columns
from tests.rows import make_df, values


def embeddings(rows):
    return make_df("vec_id bigint, embedding array<double>", rows)


def brute_force_neighbours(
    vectors: dict[int, np.ndarray], query_ids, k: int
) -> list[tuple]:
    neighbours = []
    for query_id in sorted(query_ids):
        ranked = sorted(
            (-(vector * vectors[query_id]).sum(), vec_id)
            for vec_id, vector in vectors.items()
            if vec_id != query_id
        )
        neighbours += [
            (query_id, rank, vec_id, -neg_score)
            for rank, (neg_score, vec_id) in enumerate(ranked[:k], 1)
        ]
    return neighbours


@pytest.mark.parametrize("kind", ["even", "varied norms", "tight clusters", "huge"])
def test_hnsw_graph_meets_recall_target(kind):
    rng = np.random.default_rng(1)
    points = rng.normal(size=(3100, 32))
    points = {
        "even": points,
        "varied norms": points * rng.lognormal(size=(3100, 1)),
        "tight clusters": 0.02 * points
        + rng.normal(size=(30, 32))[rng.integers(30, size=3100)],
        "huge": points * 1e100,
    }[kind]
    vectors, queries = points[:3000], points[3000:]
    stored_neighbours = HnswGraph(vectors, HnswSettings()).neighbours
    graph = HnswGraph(vectors, HnswSettings(), stored_neighbours)
    assert stored_neighbours.ndim == 1
    assert [len(layer) for layer in graph.layers] == [1, 11, 187, 3000]
    exact_top_k = np.argsort(-queries @ vectors.T)[:, :20]
    assert (
        np.mean(
            [
                np.isin(expected, actual)
                for expected, actual in zip(
                    exact_top_k, graph.search(queries, SEARCH_WIDTH)
                )
            ]
        )
        > 0.95
    )


def test_shard_and_block_results_merge_to_global_top_k(spark, tmp_path):
    vectors = dict(enumerate(np.random.default_rng(2).normal(size=(1500, 16))))
    embeddings_df = embeddings(vectors.items())
    index = build_vector_index(embeddings_df, str(tmp_path / "index"), shard_size=400)
    queries_df = embeddings_df.filter("vec_id % 20 = 0")
    assert sorted(
        vec_id for (ids,) in values(index.shards, "vec_ids") for vec_id in ids
    ) == list(vectors)
    assert index.shards.count() == 4
    exact_df = exact_neighbours(index, queries_df, 10, block_size=30)
    assert values(exact_df) == brute_force_neighbours(vectors, range(0, 1500, 20), 10)
    assert (
        recall(nearest_neighbours(index, queries_df, 10, block_size=30), exact_df)
        > 0.98
    )
    assert recall(exact_df.filter("rank <= 5"), exact_df) == 0.5


def test_sample_embeddings_meet_recall_target_with_exact_scores(spark, sample_dir):
    rows = pq.read_table(Path(sample_dir) / "embeddings.parquet").to_pylist()
    vectors = {row["vec_id"]: np.array(row["embedding"]) for row in rows}
    expected = brute_force_neighbours(
        vectors, [vec_id for vec_id in vectors if vec_id % 20 == 0], 20
    )
    actual = values(embedding_neighbours(spark, sample_dir))
    assert [row[:2] for row in actual] == [row[:2] for row in expected]
    assert all(
        score == (vectors[query_id] * vectors[vec_id]).sum()
        for query_id, _, vec_id, score in actual
    )
    assert len(
        {(row[0], row[2]) for row in actual} & {(row[0], row[2]) for row in expected}
    ) > 0.95 * len(expected)


def test_ties_between_identical_vectors_resolve_to_lowest_ids(spark, tmp_path):
    rng = np.random.default_rng(3)
    vectors = {
        vec_id: np.full(8, 3.0) if vec_id % 3 == 0 else rng.normal(size=8)
        for vec_id in range(900)
    }
    embeddings_df = embeddings(vectors.items())
    index = build_vector_index(embeddings_df, str(tmp_path / "index"), shard_size=300)
    assert values(
        nearest_neighbours(index, embeddings_df.filter("vec_id in (0, 600)"), 5)
    ) == brute_force_neighbours(vectors, [0, 600], 5)


def test_excludes_invalid_vectors(spark, tmp_path):
    valid_rows = [
        (1, [1, 0]),
        (1, [1, 0]),
        (2, [-2, 0]),
        (3, [0, 1e-30]),
        (4, [1, 1, 1]),
        (5, [1, 2, 3]),
        (6, [1]),
    ]
    invalid_vectors = [
        None,
        [],
        [0, -0.0],
        [1, None],
        [1, float("nan")],
        [float("-inf"), 1],
    ]
    embeddings_df = embeddings(
        [*valid_rows, *enumerate(invalid_vectors, 10), (None, [1, 1])]
    )
    embeddings_df = add_conflicting_columns(embeddings_df, "shard group n_dims score")
    neighbours_df = nearest_neighbours(
        build_vector_index(embeddings_df, str(tmp_path / "index")), embeddings_df, 20
    )
    assert values(neighbours_df) == [
        *[
            (1, 1, 3, 0),
            (1, 2, 2, -2),
            (2, 1, 3, 0),
            (2, 2, 1, -2),
            (3, 1, 1, 0),
            (3, 2, 2, 0),
        ],
        *[(4, 1, 5, 6), (5, 1, 4, 6)],
    ]


def test_empty_index_or_queries_return_no_rows(spark, tmp_path):
    embeddings_df = embeddings([(1, [1]), (2, [2])])
    empty_df = embeddings([])
    assert nearest_neighbours(
        build_vector_index(empty_df, str(tmp_path / "none")), embeddings_df, 3
    ).isEmpty()
    assert nearest_neighbours(
        build_vector_index(embeddings_df, str(tmp_path / "some")), empty_df, 3
    ).isEmpty()
