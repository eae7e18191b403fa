"""A small neural network that predicts a masked word from its left and right context.

The context embeddings are concatenated and passed through one ReLU layer. The output is a hierarchical softmax:
first a class of words of similar frequency, then the word within it. Frequent words have small classes that use a
flat softmax. Class sizes grow with the vocabulary, so a large vocabulary uses a binary tree for each large class,
with one logit per level. In both cases predictions are exactly normalised, and the cost of inference and of a
training step is sublinear in the vocabulary size.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property
from itertools import pairwise
from math import prod
from typing import NamedTuple

import numpy as np

from ratehouse.llm.tasks import sizes_to_offsets

# Up to this vocabulary size, a flat softmax is cheap enough for every class. Above it, only small classes use one.
_SMALL_VOCABULARY = 16_384
_NARROW_CLASS = 64
_SHORT_SEGMENT_LENGTH = 4
_CACHED_ROWS = 1024


@dataclass(frozen=True)
class NetworkConfig:
    """Network dimensions, with ``reach`` context words on each side. Word ids must be ordered by frequency."""

    reach: int = 2
    embedding_size: int = 16
    hidden_size: int = 32
    n_classes: int = 64


class _SparseGradient(NamedTuple):
    """The gradient for a set of distinct ``rows`` of one layer."""

    layer: str
    values: np.ndarray
    rows: slice | np.ndarray = slice(None)


class _SoftmaxTreeLevel(NamedTuple):
    """One level of the binary softmax trees, with an entry for each word from ``first_word`` onwards.

    Each node in ``forks`` is identified by the first word of its right subtree, whose row of ``word_weights`` it uses.
    ``sides`` is 1 for the right subtree, -1 for the left, and 0 for a word that has already reached its leaf.
    """

    first_word: int
    forks: np.ndarray
    sides: np.ndarray


def _cross_entropy(
    logits: np.ndarray, targets: np.ndarray, with_gradient: bool
) -> np.ndarray:
    """Return each column's cross-entropy loss. Overwrites ``logits``, leaving the gradient if ``with_gradient``."""
    target_index = targets, np.arange(len(targets))
    logits -= logits.max(axis=0)
    target_logits = logits[target_index]
    exp_sums = np.exp(logits, out=logits).sum(axis=0)
    if with_gradient:
        logits /= exp_sums
        logits[target_index] -= 1
    return np.log(exp_sums) - target_logits


def _segment_sums(
    rows: np.ndarray, order: np.ndarray, keys: np.ndarray, dtype: type
) -> tuple[np.ndarray, np.ndarray]:
    """Sum ``rows[order]`` over each segment of consecutive equal ``keys``, returning the sums and their keys.

    Most segments are short and are handled separately, because ``reduceat`` is slow on them.
    """
    starts = np.flatnonzero(np.append(True, keys[1:] != keys[:-1]))
    sizes = np.diff(starts, append=len(keys))
    sums = rows.take(order[starts], axis=0)
    is_long = sizes > _SHORT_SEGMENT_LENGTH
    for size in range(2, _SHORT_SEGMENT_LENGTH + 1):
        segments = np.flatnonzero(sizes == size)
        sums[segments] = rows.take(
            order[starts[segments] + np.arange(size)[:, None]], axis=0
        ).sum(axis=0, dtype=dtype)
    long_segment_rows = rows.take(order[np.repeat(is_long, sizes)], axis=0)
    sums[is_long] = np.add.reduceat(
        long_segment_rows, sizes_to_offsets(sizes[is_long])[:-1], dtype=dtype
    )
    return sums, keys[starts]


def _descend(
    weights: np.ndarray,
    accumulator: np.ndarray,
    rows: slice | np.ndarray,
    grad: np.ndarray,
    learning_rate: float,
) -> None:
    """Apply an in-place Adagrad update to the given rows of a layer. Overwrites ``grad``."""
    if isinstance(rows, slice):
        scratch = np.square(grad)
        accumulator[rows] += scratch
        grad *= np.divide(
            learning_rate, np.sqrt(accumulator[rows], out=scratch), out=scratch
        )
        weights[rows] -= grad
        return
    row_dtype = np.dtype((np.void, weights[0].nbytes))
    for start in range(0, len(rows), _CACHED_ROWS):
        chunk = slice(start, start + _CACHED_ROWS)
        copies = weights.take(rows[chunk], axis=0), accumulator.take(
            rows[chunk], axis=0
        )
        _descend(*copies, slice(None), grad[chunk], learning_rate)
        for layer, copy in zip((weights, accumulator), copies):
            layer.view(row_dtype).put(rows[chunk], copy.view(row_dtype))


class WindowNetwork:
    """A masked-word model with a vocabulary of ``n_words``. The id ``n_words`` is the padding token.

    A *window* is a row of ``2 * reach + 1`` ids with the target in the centre. All parameters are views of the flat
    array ``values``, which makes networks easy to average. The last hidden unit is constant and provides the output
    layers' biases. Classes within ``flat_bounds`` use a flat softmax, and the rest use a binary tree.
    """

    def __init__(
        self,
        architecture: NetworkConfig,
        n_words: int,
        values: np.ndarray | None = None,
    ):
        self.architecture = architecture
        self.n_words = n_words
        self.class_bounds = np.unique(
            np.ceil(n_words * np.linspace(0, 1, architecture.n_classes + 1) ** 2)
        ).astype(int)
        is_narrow = (
            np.maximum.accumulate(np.diff(self.class_bounds, prepend=0))
            <= _NARROW_CLASS
        )
        self.flat_bounds = self.class_bounds[is_narrow | (n_words <= _SMALL_VOCABULARY)]
        hidden_size = architecture.hidden_size
        embedding_size = architecture.embedding_size
        shapes = [
            (n_words + 1, embedding_size),
            (2 * architecture.reach * embedding_size, hidden_size),
            (hidden_size,),
            (len(self.class_bounds) - 1, hidden_size),
            (n_words, hidden_size),
        ]
        offsets = sizes_to_offsets([prod(shape) for shape in shapes])
        self.values = (
            np.zeros(offsets[-1], np.float32)
            if values is None
            else values.astype(np.float32)
        )
        views = [
            self.values[start:end].reshape(shape)
            for (start, end), shape in zip(pairwise(offsets), shapes)
        ]
        (
            self.embeddings,
            self.mixing,
            self.hidden_bias,
            self.class_weights,
            self.word_weights,
        ) = views

    def __reduce__(self):
        return WindowNetwork, (self.architecture, self.n_words, self.values)

    @classmethod
    def untrained(
        cls, architecture: NetworkConfig, counts: np.ndarray
    ) -> "WindowNetwork":
        """Initialise a network to the unigram distribution, so training only has to learn the effect of context."""
        network = cls(architecture, len(counts))
        rng = np.random.default_rng(0)
        network.embeddings[:] = rng.normal(0, 0.1, network.embeddings.shape)
        network.mixing[:] = rng.normal(
            0, np.sqrt(2 / len(network.mixing)), network.mixing.shape
        )
        network.class_weights[:, -1] = np.log(
            np.add.reduceat(counts, network.class_bounds[:-1]) / counts.sum()
        )
        network.word_weights[:, -1] = np.log(counts / counts.sum())
        cumsum = sizes_to_offsets(counts)
        for low, mid, high in network._forks():
            network.word_weights[mid, -1] = np.log(
                (cumsum[high] - cumsum[mid]) / (cumsum[mid] - cumsum[low])
            )
        return network

    @cached_property
    def _class_of(self) -> np.ndarray:
        return np.repeat(
            np.arange(len(self.class_weights), dtype=np.uint16),
            np.diff(self.class_bounds),
        )

    @cached_property
    def _place_of(self) -> np.ndarray:
        """The sort key of each target word: its class for flat softmax classes, otherwise its id."""
        sort_keys = np.arange(self.n_words, dtype=np.min_scalar_type(self.n_words))
        n_flat = self.flat_bounds[-1]
        sort_keys[:n_flat] = self._class_of[:n_flat]
        return sort_keys

    def _class_runs(self, targets: np.ndarray) -> Iterator[tuple[slice, slice]]:
        """Yield the row slice and word id slice of each flat softmax class present in the sorted ``targets``."""
        row_bounds = np.searchsorted(targets, self.flat_bounds)
        for rows, words in zip(
            pairwise(row_bounds.tolist()), pairwise(self.flat_bounds.tolist())
        ):
            if rows[0] < rows[1]:
                yield slice(*rows), slice(*words)

    def _forks(self) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """Yield the starts, split points and ends of the internal nodes' word ranges at each tree level."""
        bounds = self.class_bounds[len(self.flat_bounds) - 1 :]
        while len(splittable := np.flatnonzero(np.diff(bounds) > 1)):
            low = bounds[splittable]
            high = bounds[splittable + 1]
            mid = (low + high) // 2
            yield low, mid, high
            bounds = np.insert(bounds, splittable + 1, mid)

    @cached_property
    def _halvings(self) -> list[_SoftmaxTreeLevel]:
        levels = []
        for low, mid, high in self._forks():
            words = np.arange(low[0], self.n_words)
            sizes = np.diff(low, append=self.n_words)
            nodes = np.repeat(mid.astype(np.int32), sizes)
            signs = np.where(words < nodes, -1, words < np.repeat(high, sizes))
            levels.append(_SoftmaxTreeLevel(low[0], nodes, signs.astype(np.int8)))
        return levels

    def losses(
        self, windows: np.ndarray, gradient: "WindowNetwork | None" = None
    ) -> np.ndarray:
        """Return each target's negative log-likelihood, writing the gradient of their sum to ``gradient`` if given."""
        grads = None if gradient is None else []
        losses = self._losses(windows, grads)
        if gradient is not None:
            gradient.values[:] = 0
            for layer, values, rows in grads:
                getattr(gradient, layer)[rows] = values
        return losses

    def _losses(
        self, windows: np.ndarray, grads: list[_SparseGradient] | None
    ) -> np.ndarray:
        """Like ``losses``, but append sparse gradients to ``grads`` for only the rows that the windows use."""
        reach = self.architecture.reach
        order = np.argsort(self._place_of[windows[:, reach]], kind="stable")
        targets = windows[order, reach].astype(np.intp)
        context = np.delete(windows, reach, axis=1).take(order, axis=0)
        inputs = self.embeddings.take(context, axis=0).reshape(len(windows), -1)
        hidden = inputs @ self.mixing
        hidden += self.hidden_bias
        np.maximum(hidden, 0, out=hidden)
        hidden[:, -1] = 1

        logits = self.class_weights @ hidden.T
        hidden_grad = None
        losses = _cross_entropy(logits, self._class_of[targets], grads is not None)
        if grads is not None:
            grads.append(_SparseGradient("class_weights", logits @ hidden))
            hidden_grad = logits.T @ self.class_weights
        losses += self._flat_losses(targets, hidden, hidden_grad, grads)
        if targets[-1] >= self.flat_bounds[-1]:
            losses += self._halving_losses(targets, hidden, hidden_grad, grads)
        if grads is not None:
            hidden_grad[:, -1] = 0
            hidden_grad *= hidden > 0
            grads += self._propagate(hidden_grad, inputs, context)
        window_losses = np.empty_like(losses)
        window_losses[order] = losses
        return window_losses

    def _flat_losses(
        self,
        targets: np.ndarray,
        hidden: np.ndarray,
        hidden_grad: np.ndarray | None,
        grads: list[_SparseGradient] | None,
    ) -> np.ndarray:
        """Return the sorted targets' flat softmax losses, accumulating into ``hidden_grad`` and ``grads`` if given."""
        losses = np.zeros(len(targets), np.float32)
        if grads is not None:
            weight_grad = np.zeros_like(self.word_weights[: self.flat_bounds[-1]])
            grads.append(
                _SparseGradient("word_weights", weight_grad, slice(len(weight_grad)))
            )
        for rows, words in self._class_runs(targets):
            logits = self.word_weights[words] @ hidden[rows].T
            losses[rows] = _cross_entropy(
                logits, targets[rows] - words.start, grads is not None
            )
            if grads is not None:
                np.matmul(logits, hidden[rows], out=weight_grad[words])
                hidden_grad[rows] += logits.T @ self.word_weights[words]
        return losses

    def _halving_losses(
        self,
        targets: np.ndarray,
        hidden: np.ndarray,
        hidden_grad: np.ndarray | None,
        grads: list[_SparseGradient] | None,
    ) -> np.ndarray:
        """Return the sorted targets' binary tree losses, accumulating into ``hidden_grad`` and ``grads`` if given."""
        losses = np.zeros(len(targets), np.float32)
        visited_nodes = []
        starts = np.searchsorted(
            targets, [level.first_word for level in self._halvings]
        )
        offsets = sizes_to_offsets(len(targets) - starts)
        node_grads = np.empty(
            (offsets[-1] if grads is not None else 0, hidden.shape[1]), np.float32
        )
        for level, start, (grad_start, grad_end) in zip(
            self._halvings, starts, pairwise(offsets)
        ):
            words = targets[start:] - level.first_word
            nodes = level.forks[words]
            signs = level.sides[words].astype(np.float32)
            weights = self.word_weights.take(nodes, axis=0)
            margins = signs * np.einsum("ij,ij->i", weights, hidden[start:])
            log_loss = np.log1p(np.exp(-np.abs(margins))) - np.minimum(margins, 0)
            losses[start:] += log_loss * np.abs(signs)
            if grads is not None:
                errors = (signs * (np.exp(-log_loss) - 1))[:, None]
                hidden_grad[start:] += np.multiply(weights, errors, out=weights)
                np.multiply(hidden[start:], errors, out=node_grads[grad_start:grad_end])
                visited_nodes.append(np.where(signs, nodes, -1))
        if grads is not None:
            nodes = np.concatenate(visited_nodes)
            order = np.flatnonzero(nodes >= 0)
            grads.append(
                _SparseGradient(
                    "word_weights",
                    *_segment_sums(node_grads, order, nodes[order], np.float32),
                )
            )
        return losses

    def _propagate(
        self, hidden_grad: np.ndarray, inputs: np.ndarray, context: np.ndarray
    ) -> list[_SparseGradient]:
        """Backpropagate ``hidden_grad`` to the hidden layer's weights and bias and to the embeddings."""
        input_grads = (hidden_grad @ self.mixing.T).reshape(context.size, -1)
        # A byte-wise radix sort runs in linear time.
        order = np.lexsort(context.reshape(-1, 1).view(np.uint8).T)
        return [
            _SparseGradient("mixing", inputs.T @ hidden_grad),
            _SparseGradient("hidden_bias", hidden_grad.sum(axis=0)),
            _SparseGradient(
                "embeddings",
                *_segment_sums(input_grads, order, context.take(order), np.float64),
            ),
        ]

    def learn(self, minibatches: Iterator[np.ndarray], learning_rate: float) -> int:
        """Take an Adagrad step on each minibatch of windows, and return the number of windows seen."""
        accumulators = WindowNetwork(self.architecture, self.n_words)
        n_seen = 0
        accumulators.values[:] = 1
        for windows in minibatches:
            grads = []
            self._losses(windows, grads)
            for layer, values, rows in grads:
                _descend(
                    getattr(self, layer),
                    getattr(accumulators, layer),
                    rows,
                    values,
                    learning_rate,
                )
            n_seen += len(windows)
        return n_seen
