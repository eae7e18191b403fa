"""A hierarchical navigable small-world (HNSW) graph for maximum inner product search over one shard of vectors.

Follows Malkov and Yashunin (TPAMI 2020), except that inserts and queries are processed in batches so that all the
work is vectorised. Nodes must be in random order, which lets each layer hold just a prefix of them.
"""

from dataclasses import dataclass

import numpy as np

from ratehouse.llm.tasks import sizes_to_offsets

NO_NODE = -1

_BATCH_SIZE = 256
_VALUES_PER_BATCH = 1 << 16
_ENTRY_NODES = 4
# Several nodes are expanded per step, so that a full beam is covered in this many steps.
_STEPS_PER_BEAM = 16


def _scale_vectors(vectors: np.ndarray, axis: int | None) -> np.ndarray:
    """Scale the vectors so their inner products cannot overflow, and cast them to float32."""
    return (vectors / np.abs(vectors).max(axis=axis, keepdims=True)).astype(np.float32)


def _flat_indices(matrix: np.ndarray, columns: np.ndarray) -> np.ndarray:
    """Convert per-row column indices to flat indices, which are much faster in NumPy than (row, column) pairs."""
    return columns + matrix.shape[1] * np.arange(len(matrix))[:, None]


def _inner_products(
    queries: np.ndarray, query_rows: np.ndarray, vectors: np.ndarray, nodes: np.ndarray
) -> np.ndarray:
    """Compute the inner product of each (query, node) pair, in batches that fit in the CPU cache."""
    products = np.empty(len(nodes), np.float32)
    batch_size = max(1, _VALUES_PER_BATCH // vectors.shape[1])
    for start in range(0, len(nodes), batch_size):
        batch = slice(start, start + batch_size)
        products[batch] = np.vecdot(
            queries.take(query_rows[batch], axis=0), vectors.take(nodes[batch], axis=0)
        )
    return products


def _search_layer(
    vectors: np.ndarray,
    links: np.ndarray,
    queries: np.ndarray,
    entry_points: np.ndarray,
    beam_width: int,
) -> np.ndarray:
    """Run best-first search from each query's entry points. Return its top ``beam_width`` nodes, padded and unsorted."""
    visited = np.zeros((len(queries), len(links) + 1), bool)
    visited[:, 0] = True
    beam = np.full((len(queries), beam_width), NO_NODE, np.int32)
    scores = np.full(beam.shape, -np.inf, np.float32)
    unexpanded = scores.copy()
    n_expanded = max(min(beam_width, _ENTRY_NODES), beam_width // _STEPS_PER_BEAM)
    candidates = entry_points[:, None, :].copy()
    while True:
        for nodes in candidates.swapaxes(0, 1):
            visited_indices = _flat_indices(visited, nodes - NO_NODE)
            np.putmask(nodes, visited.take(visited_indices), NO_NODE)
            visited.put(visited_indices, True)
        candidates = candidates.reshape(len(queries), -1)
        unvisited = np.flatnonzero(candidates != NO_NODE)
        candidate_scores = np.full(candidates.shape, -np.inf, np.float32)
        candidate_scores.put(
            unvisited,
            _inner_products(
                queries,
                unvisited // candidates.shape[1],
                vectors,
                candidates.take(unvisited),
            ),
        )

        scores = np.hstack([scores, candidate_scores])
        top_indices = _flat_indices(
            scores, np.argpartition(scores, -beam_width, axis=1)[:, -beam_width:]
        )
        scores = scores.take(top_indices)
        beam = np.hstack([beam, candidates]).take(top_indices)
        unexpanded = np.hstack([unexpanded, candidate_scores]).take(top_indices)

        to_expand = _flat_indices(
            beam, np.argpartition(unexpanded, -n_expanded, axis=1)[:, -n_expanded:]
        )
        is_expandable = np.isfinite(unexpanded.take(to_expand))
        if not is_expandable.any():
            return beam
        unexpanded.put(to_expand, -np.inf)
        candidates = np.where(
            is_expandable[:, :, None], links[beam.take(to_expand)], NO_NODE
        )


def _select_neighbours(
    vectors: np.ndarray, nodes: np.ndarray, candidates: np.ndarray, degree: int
) -> np.ndarray:
    """Select candidates closer to the node than to any already selected neighbour, then fill with the closest others.

    This diversity heuristic keeps links in all directions, preserving connectivity between clusters.
    """
    rows = np.arange(len(nodes))[:, None]
    scores = np.where(
        candidates == NO_NODE,
        -np.inf,
        np.einsum("id,ijd->ij", vectors[nodes], vectors[candidates]),
    )
    order = np.argsort(-scores, axis=1, kind="stable")
    candidates = candidates[rows, order]
    scores = scores[rows, order]
    candidate_vectors = vectors[candidates]
    dominates = np.triu(
        candidate_vectors @ candidate_vectors.swapaxes(1, 2) > scores[:, None, :], 1
    )
    is_pruned = candidates == NO_NODE
    for rank in range(candidates.shape[1]):
        is_pruned |= dominates[:, rank] & ~is_pruned[:, rank, None]
    return candidates[rows, np.argsort(is_pruned, axis=1, kind="stable")[:, :degree]]


def _add_reverse_links(
    vectors: np.ndarray, links: np.ndarray, nodes: np.ndarray, selected: np.ndarray
) -> None:
    """Link the selected neighbours back to each new node, rerunning selection for any that exceed the maximum degree."""
    degree = links.shape[1]
    rank, source = np.nonzero(selected.T != NO_NODE)
    order = np.argsort(selected[source, rank], kind="stable")
    targets, n_incoming = np.unique(selected[source, rank], return_counts=True)
    incoming = np.full((len(targets), n_incoming.max()), NO_NODE, np.int32)
    incoming[np.arange(incoming.shape[1]) < n_incoming[:, None]] = nodes[source[order]]

    candidates = -np.sort(-np.hstack([links[targets], incoming[:, :degree]]), axis=1)
    links[targets] = candidates[:, :degree]
    sizes = (candidates != NO_NODE).sum(axis=1)
    to_prune = np.argsort(sizes, kind="stable")[np.count_nonzero(sizes <= degree) :]
    for start in range(0, len(to_prune), _BATCH_SIZE):
        batch = to_prune[start : start + _BATCH_SIZE]
        links[targets[batch]] = _select_neighbours(
            vectors, targets[batch], candidates[batch, : sizes[batch].max()], degree
        )


@dataclass(frozen=True)
class HnswSettings:
    """Build parameters: ``degree`` links per node (doubled in the bottom layer) and the beam width ``build_width``."""

    degree: int = 16
    build_width: int = 64


class HnswGraph:
    """An HNSW graph whose layers, top first, are views of one flat ``neighbours`` array padded with ``NO_NODE``.

    The graph is built if ``neighbours`` is not provided. In every layer a node's last link points to the next node,
    so all nodes stay reachable regardless of which links are pruned.
    """

    def __init__(
        self,
        vectors: np.ndarray,
        settings: HnswSettings,
        neighbours: np.ndarray | None = None,
    ):
        self.vectors = _scale_vectors(vectors, axis=None)
        self.settings = settings
        shapes = [(len(vectors), 2 * settings.degree + 1)]
        while shapes[0][0] > 1:
            shapes.insert(
                0, (max(1, shapes[0][0] // settings.degree), settings.degree + 1)
            )
        offsets = sizes_to_offsets([n_nodes * width for n_nodes, width in shapes])
        self.neighbours = (
            np.full(offsets[-1], NO_NODE, np.int32)
            if neighbours is None
            else neighbours
        )
        self.layers = [
            flat.reshape(shape)
            for flat, shape in zip(np.split(self.neighbours, offsets[1:-1]), shapes)
        ]
        if neighbours is None:
            for level in range(1, len(self.layers)):
                self._build_layer(level)

    def _build_layer(self, level: int) -> None:
        upper_links = self.layers[level - 1][:, :-1]
        links = self.layers[level][:, :-1]
        links[: len(upper_links), : upper_links.shape[1]] = upper_links
        n_inserted = len(upper_links)
        while n_inserted < len(links):
            # Nodes in the same batch cannot link to each other, so keep batches small relative to the existing graph.
            nodes = np.arange(
                n_inserted,
                min(len(links), n_inserted + min(_BATCH_SIZE, 1 + n_inserted // 4)),
            )
            candidates = self._descend(
                self.vectors[nodes], level, self.settings.build_width
            )
            selected = _select_neighbours(
                self.vectors, nodes, candidates, self.settings.degree
            )
            links[nodes, : selected.shape[1]] = selected
            _add_reverse_links(self.vectors, links, nodes, selected)
            n_inserted += len(nodes)
        next_nodes = np.roll(np.arange(len(links)), -1)
        self.layers[level][:, -1] = np.where(
            (links == next_nodes[:, None]).any(axis=1), NO_NODE, next_nodes
        )

    def _descend(self, queries: np.ndarray, level: int, beam_width: int) -> np.ndarray:
        """Find entry points with a narrow search of the layers above ``level``, then search it with the full beam."""
        entry_points = np.zeros((len(queries), 1), np.int32)
        for links in self.layers[1:level]:
            entry_points = _search_layer(
                self.vectors, links, queries, entry_points, _ENTRY_NODES
            )
        return _search_layer(
            self.vectors, self.layers[level], queries, entry_points, beam_width
        )

    def search(self, queries: np.ndarray, beam_width: int) -> np.ndarray:
        """Return the top ``beam_width`` nodes found for each query, unsorted and padded with ``NO_NODE``."""
        batches = np.split(
            _scale_vectors(queries, axis=1),
            range(_BATCH_SIZE, len(queries), _BATCH_SIZE),
        )
        return np.vstack(
            [
                self._descend(batch, len(self.layers) - 1, beam_width)
                for batch in batches
            ]
        )
