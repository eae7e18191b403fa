"""Tests for SimHash fingerprints, the Gray code index and connected components against brute-force references."""

import random
import re
from collections import defaultdict

import numpy as np
import pytest
import xxhash

from ratehouse.llm.components import find_connected_components
from ratehouse.llm.gray_index import (
    GrayTree,
    IndexLayout,
    find_near_duplicate_edges,
    gray_code,
    key_masks,
    with_gray_ranks,
)
from ratehouse.llm.queries import near_duplicate_components
from ratehouse.llm.simhash import (
    drop_near_duplicates,
    compute_fingerprint,
    near_duplicate_groups,
)
from tests.llm.texts import (
    EDGE_CASE_ROWS,
    documents,
    generate_text,
    add_conflicting_columns,
)
from tests.rows import make_df, values

UINT64_MASK = (1 << 64) - 1


def reference_fingerprint(text: str | None) -> int:
    words = re.findall(
        r"[^\x20\x09-\x0D]+",
        re.sub("[A-Z]", lambda match: match[0].lower(), text or ""),
    )
    shingles = (
        [" ".join(words[i : i + 4]) for i in range(max(len(words) - 3, 1))]
        if words
        else []
    )
    hashes = [
        xxhash.xxh64(shingle.encode(), seed=42).intdigest() for shingle in shingles
    ]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(value >> bit & 1 for value in hashes) > len(hashes)
    )


def components(edges) -> set[frozenset]:
    component_by_node = {}
    for a, b in edges:
        merged = component_by_node.get(a, frozenset([a])) | component_by_node.get(
            b, frozenset([b])
        )
        component_by_node |= dict.fromkeys(merged, merged)
    return set(component_by_node.values())


def find_near_duplicate_pairs(
    fingerprints, max_distance: int = 4
) -> list[tuple[int, int]]:
    return [
        (a, b)
        for a in fingerprints
        for b in fingerprints
        if a < b and ((a ^ b) & UINT64_MASK).bit_count() <= max_distance
    ]


def generate_clustered_fingerprints(seed: int) -> list[int]:
    """Generate fingerprints from random walks that flip up to six bits per step, plus one dense cluster."""
    rng = random.Random(seed)
    fingerprints = {0, UINT64_MASK}
    for _ in range(30):
        value = rng.getrandbits(64)
        for _ in range(10):
            value ^= sum(1 << bit for bit in rng.sample(range(64), rng.randint(1, 6)))
            fingerprints.add(value)
    fingerprints |= {
        value ^ 1 << rng.randrange(64) ^ 1 << rng.randrange(64) for _ in range(150)
    }
    return np.array(sorted(fingerprints), np.uint64).view(np.int64).tolist()


def test_fingerprints_match_reference_implementation():
    for _, text in [
        *EDGE_CASE_ROWS,
        (0, "a b c"),
        (0, "A\vB\fc d"),
        (0, "a b c d e"),
        (0, "x " * 9),
    ]:
        assert compute_fingerprint(
            (text or "").encode(), 4
        ) & UINT64_MASK == reference_fingerprint(text)


def test_gray_ranks_invert_the_gray_code(spark):
    ranks = [0, 1, 2, 3, 77, 1 << 40, (1 << 63) - 1, 1 << 63, UINT64_MASK]
    codes = (
        np.array([rank ^ rank >> 1 for rank in ranks], np.uint64)
        .view(np.int64)
        .tolist()
    )
    ranked_df = with_gray_ranks(
        make_df("place int, code bigint", enumerate(codes)), "code"
    )
    assert [rank + (1 << 63) for _, rank in values(ranked_df)] == ranks
    assert values(ranked_df.withColumn("code", gray_code(ranked_df["code"]))) == list(
        enumerate(codes)
    )


def test_at_least_one_key_mask_excludes_all_differing_bits():
    rng = random.Random(1)
    for _ in range(2000):
        differing_bits = sum(1 << bit for bit in rng.sample(range(64), 4))
        assert any(not mask & differing_bits for mask in key_masks(4, 2))


def test_each_bit_is_stored_once_per_root_to_leaf_path():
    fingerprints = np.array(generate_clustered_fingerprints(2)).view(np.uint64)
    levels = GrayTree(fingerprints).levels
    for index, fingerprint in enumerate(fingerprints):
        assert (
            sum(int(mask[index // width]) for width, mask, _ in levels) == UINT64_MASK
        )
        assert (
            sum(int(pattern[index // width]) for width, _, pattern in levels)
            == fingerprint
        )


def test_tree_search_matches_brute_force():
    fingerprints = np.array(generate_clustered_fingerprints(3)).view(np.uint64)
    matches = GrayTree(fingerprints).search(
        fingerprints,
        np.full(len(fingerprints), -1),
        np.arange(len(fingerprints)),
        np.uint64(0),
        4,
    )
    assert set(zip(*matches)) == set(
        zip(*np.nonzero(np.bitwise_count(fingerprints[:, None] ^ fingerprints) <= 4))
    )


@pytest.mark.parametrize(
    ("max_distance", "shape"),
    [
        (4, IndexLayout()),
        (4, IndexLayout(1, page_size=16, fanout=4)),
        (2, IndexLayout(3, 50)),
    ],
)
def test_edges_yield_same_components_as_brute_force(
    spark, many_tasks, max_distance, shape
):
    fingerprints = generate_clustered_fingerprints(4)
    edges = values(
        find_near_duplicate_edges(
            make_df("fingerprint bigint", zip(fingerprints)), max_distance, shape
        )
    )
    assert components(edges) == components(
        find_near_duplicate_pairs(fingerprints, max_distance)
    )


def test_edge_count_is_linear_in_dense_cluster_size(spark):
    cluster = {1 << low | 1 << high for low in range(63) for high in range(low)}
    assert find_near_duplicate_edges(
        make_df("fingerprint bigint", zip(cluster)), 4
    ).count() < len(key_masks(4, 2)) * len(cluster)


def test_finds_components_of_sorted_path_and_star_graphs(spark):
    edges = (
        [(n, n + 1) for n in range(60)]
        + [(5000, n) for n in range(1000, 3000)]
        + [(-1, -2)]
    )
    groups = defaultdict(set)
    for node, label in values(
        find_connected_components(make_df("a bigint, b bigint", edges))
    ):
        groups[label].add(node)
    assert sorted(map(sorted, groups.values())) == [
        [-2, -1],
        list(range(61)),
        [*range(1000, 3000), 5000],
    ]


def test_sample_corpus_components_match_brute_force(
    spark, sample_dir, sample_documents
):
    fingerprints = {
        doc_id: reference_fingerprint(row["text"])
        for doc_id, row in sample_documents.items()
    }
    group_by_fingerprint = {
        value: group
        for group in components(find_near_duplicate_pairs(set(fingerprints.values())))
        for value in group
    }
    expected = [
        (
            doc_id,
            f"{value:016x}",
            min(
                other_id
                for other_id in fingerprints
                if fingerprints[other_id] in group_by_fingerprint.get(value, [value])
            ),
        )
        for doc_id, value in sorted(fingerprints.items())
    ]
    assert group_by_fingerprint
    assert values(near_duplicate_components(spark, sample_dir)) == expected


def test_assigns_group_to_every_edge_case_row(spark):
    docs = add_conflicting_columns(
        documents(EDGE_CASE_ROWS), "fingerprint component_id label"
    )
    actual = values(near_duplicate_groups(docs), "doc_id", "component_id")
    blank_rows = [(-3, -3), (-2, -3), (-1, -3)]
    assert actual == [
        (None, None),
        (-7, -7),
        (-7, -7),
        (-6, -6),
        (-5, -5),
        (-4, -4),
        *blank_rows,
        (1 << 62, 1 << 62),
    ]


def test_deduplication_keeps_one_row_per_group(spark):
    text = generate_text(1, 2000)
    rows = [(3, text), (3, text), (4, text.upper()), (5, text + " end")]
    rows += [(5, "other"), (None, "nameless"), (9, "nameless")]
    deduplicated_df = drop_near_duplicates(
        add_conflicting_columns(documents(rows), "stays count key_doc_id")
    )
    assert deduplicated_df.columns == ["doc_id", "text", "stays", "count", "key_doc_id"]
    assert values(deduplicated_df, "doc_id", "text") == [
        (None, "nameless"),
        (3, text),
        (5, "other"),
    ]


def test_corpus_without_duplicates_is_unchanged(spark):
    docs = documents([(doc_id, generate_text(doc_id, 50)) for doc_id in (None, 1, 2)])
    assert values(near_duplicate_groups(docs), "doc_id", "component_id") == [
        (None, None),
        (1, 1),
        (2, 2),
    ]
    assert values(
        drop_near_duplicates(docs, shape=IndexLayout(key_blocks=3))
    ) == values(docs)


def test_empty_corpus_has_no_groups(spark):
    assert near_duplicate_groups(documents([])).isEmpty()
