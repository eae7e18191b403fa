"""Document scoring by masked pseudo-likelihood, using a window network trained on the corpus itself.

Word counts cover the full corpus. Training masks each word once per epoch and uses local updates with model averaging:
each task trains a copy of the network on its own windows, and the copies are averaged through a shuffle. Scoring then
masks each word in turn.

The vocabulary includes every word that is frequent enough to learn from, so the network grows with the corpus. Rare
words are predicted as a single class. Scoring splits its probability in proportion to their counts, which are joined
from the stored word count table.
"""

import math
import zlib
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import partial
from itertools import pairwise
from operator import add

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from numpy.lib.stride_tricks import sliding_window_view
from pyspark import RDD, Broadcast
from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from ratehouse.frames import written
from ratehouse.llm.corpus import key_texts_by_row, row_key, text_or_empty
from ratehouse.llm.tasks import (
    with_text_annotations,
    map_partitions,
    sizes_to_offsets,
    slice_by_bytes,
)
from ratehouse.llm.window_network import NetworkConfig, WindowNetwork
from ratehouse.llm.words import TokenizedTexts, tokenize
from ratehouse.session import work_folder

_RARE_TOKEN = ""
_MAX_WORD_BYTES = 64
_WINDOW_BATCH_SIZE = 8192
_UPDATE_SLICES = 256
_TASKS_PER_PARTIAL_SUM = 1024
_TASK_WINDOWS_PER_WORD = 24


@dataclass(frozen=True)
class MaskedTrainingSettings:
    """Settings for training the network.

    The vocabulary includes every word with at least ``min_count`` occurrences, about ten per word parameter. For a
    small corpus it is extended to ``min_words`` with the next most frequent words. Each word in the corpus is the
    centre of a training window. Windows are split across ``n_merges`` rounds of local updates, each followed by model
    averaging. A task processes about ``task_windows`` windows, or one file split if that is larger, so the number of
    tasks grows with the corpus.
    """

    architecture: NetworkConfig = NetworkConfig()
    min_count: int = 500
    min_words: int = 16_384
    n_merges: int = 4
    epochs: int = 1
    task_windows: int = 400_000
    minibatch: int = 4096
    rate: float = 0.05

    def n_tasks(self, counts: np.ndarray) -> int:
        """Return the maximum number of tasks per training round for the given word counts.

        Each task copies and shuffles the whole network. Once the vocabulary exceeds ``min_words``, task size therefore
        scales with it, which keeps that overhead proportional to the corpus size.
        """
        min_task_windows = (
            _TASK_WINDOWS_PER_WORD * len(counts) if len(counts) > self.min_words else 0
        )
        return math.ceil(
            counts.sum() / self.n_merges / max(self.task_windows, min_task_windows)
        )


@dataclass(frozen=True)
class Vocabulary:
    """Words sorted by descending count. The empty string represents the ``n_rare`` rare words and all unseen words.

    The Parquet table at ``counts_path`` stores the count ``n`` of every ``word``, including rare ones.
    """

    words: pa.StringArray
    counts: np.ndarray
    n_rare: int
    counts_path: str

    @property
    def rare_id(self) -> int:
        """The token id shared by all rare words."""
        return self.words.index(_RARE_TOKEN).as_py()

    @property
    def id_type(self) -> np.dtype:
        """The smallest dtype that holds every token id, including the padding id."""
        return np.min_scalar_type(len(self.words))

    def padded_ids(
        self, words: TokenizedTexts, reach: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the token ids with ``reach`` padding ids around each text, and the text index of each word."""
        text_indices = np.repeat(
            np.arange(len(words.bounds) - 1), np.diff(words.bounds)
        )
        window_starts = np.arange(len(text_indices)) + reach * text_indices
        padded = np.full(
            len(text_indices) + reach * len(words.bounds) + 1,
            len(self.words),
            self.id_type,
        )
        padded[window_starts + reach] = (
            pc.index_in(words.values, value_set=self.words)
            .fill_null(self.rare_id)
            .to_numpy()
        )
        return padded, text_indices

    def windows(self, padded: np.ndarray, reach: int) -> np.ndarray:
        """Return the context window of every word that has ``reach`` ids on each side."""
        windows = sliding_window_view(padded, 2 * reach + 1)
        return windows[windows[:, reach] < len(self.words)]


@dataclass(frozen=True)
class MaskedModel:
    """A vocabulary and the network that predicts its words."""

    vocabulary: Vocabulary
    network: WindowNetwork

    def score(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return each text's word count and total log-probability, treating rare words as unseen."""
        return self.score_with_rare_words(texts)[:2]

    def score_with_rare_words(
        self, texts: pa.Array
    ) -> tuple[np.ndarray, np.ndarray, pa.ListArray]:
        """Like ``score``, but also return each text's rare words. One with count n is n times as likely as scored."""
        reach = self.network.architecture.reach
        rare_id = self.vocabulary.rare_id
        words = tokenize(texts)
        padded, text_indices = self.vocabulary.padded_ids(words, reach)
        windows = self.vocabulary.windows(padded, reach)
        is_rare = windows[:, reach] == rare_id
        losses = math.log(self.vocabulary.counts[rare_id]) * is_rare
        for start in range(0, len(windows), _WINDOW_BATCH_SIZE):
            batch_slice = slice(start, start + _WINDOW_BATCH_SIZE)
            losses[batch_slice] += self.network.losses(windows[batch_slice])
        rare_offsets = sizes_to_offsets(
            np.bincount(text_indices[is_rare], minlength=len(texts))
        )
        rare_words = pa.ListArray.from_arrays(
            rare_offsets.astype(np.int32), words.values.filter(is_rare)
        )
        return (
            np.diff(words.bounds),
            np.bincount(text_indices, -losses, len(texts)).astype(float),
            rare_words,
        )


def build_vocabulary(
    texts: DataFrame, min_count: int, min_words: int = 1
) -> Vocabulary:
    """Count all words (see ``tokenize``) and build a vocabulary of those with at least ``min_count`` occurrences.

    A vocabulary smaller than ``min_words`` is extended with the next most frequent words, breaking ties alphabetically.
    """

    def count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[list]:
        for batch in batches:
            for batch_slice in slice_by_bytes(batch["text"], 16 << 20):
                yield tokenize(
                    batch["text"][batch_slice]
                ).values.value_counts().flatten()

    partial_counts = map_partitions(
        texts, count_words, pa.schema({"word": pa.string(), "n": pa.int64()})
    )
    path = work_folder(texts.sparkSession, "word-counts")
    partial_counts.groupBy("word").agg(F.sum("n").alias("n")).write.parquet(path)
    counts = texts.sparkSession.read.parquet(path)
    is_short = F.octet_length("word") <= _MAX_WORD_BYTES
    is_frequent = is_short & (F.col("n") >= min_count)
    n_distinct, n_frequent, total = counts.agg(
        F.count("*"), F.count_if(is_frequent), F.zeroifnull(F.sum("n"))
    ).first()
    vocab_counts = dict(
        counts.filter(is_short)
        .orderBy(F.desc("n"), "word")
        .take(max(n_frequent, min_words - 1))
    )
    n_rare = n_distinct - len(vocab_counts)
    vocab_counts[_RARE_TOKEN] = total - sum(vocab_counts.values()) + 1
    words = sorted(vocab_counts, key=lambda word: (-vocab_counts[word], word))
    return Vocabulary(
        pa.array(words), np.array([vocab_counts[word] for word in words]), n_rare, path
    )


def _write_training_blocks(
    texts: DataFrame, vocabulary: Vocabulary, settings: MaskedTrainingSettings
) -> DataFrame:
    """Write the texts as blocks of ``ids``, partitioned by round (``stretch``) so each is read only once per epoch.

    Blocks overlap just enough for every window to fall in exactly one block.
    """
    reach = settings.architecture.reach

    def split_into_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[list]:
        for batch in batches:
            for batch_slice in slice_by_bytes(batch["text"]):
                padded, _ = vocabulary.padded_ids(
                    tokenize(batch["text"][batch_slice]), reach
                )
                offsets = np.unique(
                    np.arange(settings.n_merges + 1)
                    * (len(padded) - 2 * reach)
                    // settings.n_merges
                )
                blocks = [
                    padded[start : end + 2 * reach].tobytes()
                    for start, end in pairwise(offsets)
                ]
                yield [range(len(blocks)), blocks]

    blocks = map_partitions(
        texts, split_into_blocks, pa.schema({"stretch": pa.int32(), "ids": pa.binary()})
    )
    path = work_folder(texts.sparkSession, "training-blocks")
    blocks.write.partitionBy("stretch").parquet(path)
    return texts.sparkSession.read.schema(blocks.schema).parquet(path)


def _minibatches(
    model: MaskedModel, size: int, blocks: Iterable[Row]
) -> Iterator[np.ndarray]:
    """Yield each block's windows in minibatches, in a random order seeded by the block's contents."""
    for block in blocks:
        padded = np.frombuffer(block["ids"], model.vocabulary.id_type)
        windows = model.vocabulary.windows(padded, model.network.architecture.reach)
        if len(windows):
            order = np.random.default_rng(zlib.crc32(padded)).permutation(len(windows))
            yield from np.array_split(windows[order], math.ceil(len(windows) / size))


def _local_update(
    model: Broadcast, minibatch: int, rate: float, blocks: Iterable[Row]
) -> Iterator[np.ndarray]:
    """Train on one partition and yield the parameter delta weighted by the window count, with that count appended."""
    global_network = model.value.network
    local_network = WindowNetwork(
        global_network.architecture, global_network.n_words, global_network.values
    )
    n_windows = local_network.learn(_minibatches(model.value, minibatch, blocks), rate)
    yield n_windows * np.append(
        local_network.values - global_network.values, np.float32(1)
    )


def _total(updates: RDD) -> np.ndarray:
    """Sum the per-task arrays, reducing by slice in two stages so that no single node receives them all."""

    def key_by_slice(
        task_id: int, arrays: Iterable[np.ndarray]
    ) -> Iterator[tuple[int, np.ndarray]]:
        for array in arrays:
            yield from enumerate(
                np.array_split(array, _UPDATE_SLICES),
                task_id // _TASKS_PER_PARTIAL_SUM * _UPDATE_SLICES,
            )

    n_tasks = max(1, updates.getNumPartitions())
    subtotals = updates.mapPartitionsWithIndex(key_by_slice).reduceByKey(add, n_tasks)
    by_slice = subtotals.map(
        lambda subtotal: (subtotal[0] % _UPDATE_SLICES, subtotal[1])
    )
    totals = by_slice.reduceByKey(add, min(n_tasks, _UPDATE_SLICES)).collectAsMap()
    return np.concatenate(
        [totals.get(slice_index, []) for slice_index in range(_UPDATE_SLICES)]
    )


def train_masked_model(
    docs: DataFrame, settings: MaskedTrainingSettings = MaskedTrainingSettings()
) -> MaskedModel:
    """Train a masked model on all documents. An empty corpus produces a model that treats every word as rare."""
    texts = docs.select(text_or_empty().alias("text"))
    vocabulary = build_vocabulary(texts, settings.min_count, settings.min_words)
    blocks = _write_training_blocks(texts, vocabulary, settings)
    n_tasks = settings.n_tasks(vocabulary.counts)

    network = WindowNetwork.untrained(settings.architecture, vocabulary.counts)
    n_rounds = settings.epochs * settings.n_merges
    for round_index in range(n_rounds):
        round_blocks = (
            blocks.filter(F.col("stretch") == round_index % settings.n_merges)
            .coalesce(n_tasks)
            .rdd
        )
        model = docs.sparkSession.sparkContext.broadcast(
            MaskedModel(vocabulary, network)
        )
        update_fn = partial(
            _local_update,
            model,
            settings.minibatch,
            settings.rate * (1 - round_index / n_rounds),
        )
        totals = _total(round_blocks.mapPartitions(update_fn))
        model.destroy()
        if totals.any():
            network = WindowNetwork(
                settings.architecture,
                network.n_words,
                network.values + totals[:-1] / totals[-1],
            )
    return MaskedModel(vocabulary, network)


def _scores_by_key(docs: DataFrame, model: MaskedModel) -> DataFrame:
    """Return ``n_words`` and ``log_likelihood`` per ``row_key`` (as ``doc_id``), adjusted for rare word counts."""
    schema = pa.schema(
        {
            "n_words": pa.int64(),
            "as_unseen": pa.float64(),
            "rare_words": pa.list_(pa.string()),
        }
    )
    scores = with_text_annotations(
        key_texts_by_row(docs), model.score_with_rare_words, schema
    ).drop("text")
    scores = written(
        scores.withColumn("n_rare", F.size("rare_words")), "network-scores"
    )
    counts = docs.sparkSession.read.parquet(model.vocabulary.counts_path)
    rare_counts = scores.select("doc_id", F.explode("rare_words").alias("word")).join(
        counts, "word", "left"
    )
    # Use a mean because duplicate rows share a key and would inflate a sum.
    means = rare_counts.groupBy("doc_id").agg(
        F.avg(F.zeroifnull(F.log("n"))).alias("mean_log_count")
    )
    scores = (
        scores.drop("rare_words")
        .dropDuplicates(["doc_id"])
        .join(means, "doc_id", "left")
    )
    log_likelihood = F.col("as_unseen") + F.col("n_rare") * F.zeroifnull(
        "mean_log_count"
    )
    return scores.select("doc_id", "n_words", log_likelihood.alias("log_likelihood"))


def score_documents(docs: DataFrame, model: MaskedModel) -> DataFrame:
    """Add ``n_words``, ``log_likelihood`` and ``pseudo_perplexity``. Texts are shuffled only if selected downstream.

    ``log_likelihood`` is the sum of each word's natural log-probability given its left and right context. A text that
    is null or has no words gets 0 and a null perplexity. The network uses single precision, so scores for identical
    texts agree to about six digits.
    """
    key, score = (name + "_" * max(map(len, docs.columns)) for name in ("key", "score"))
    scores = (
        _scores_by_key(docs, model)
        .select("doc_id", F.struct("n_words", "log_likelihood"))
        .toDF(key, score)
    )
    scored = docs.withColumn(key, row_key()).join(scores, key, "left")
    scored = scored.withColumns(
        {name: F.col(score)[name] for name in ("n_words", "log_likelihood")}
    ).drop(key, score)
    return scored.withColumn(
        "pseudo_perplexity", F.exp(-F.try_divide("log_likelihood", "n_words"))
    )
