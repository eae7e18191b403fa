"""Tests for the masked language model: numerical correctness, training and scoring."""

import math
import random
import re
import tracemalloc
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from ratehouse.llm import likelihood
from ratehouse.llm.likelihood import (
    MaskedTrainingSettings,
    build_vocabulary,
    score_documents,
    train_masked_model,
)
from ratehouse.llm.queries import pseudo_likelihoods
from ratehouse.llm.window_network import NetworkConfig, WindowNetwork
from tests.llm.texts import EDGE_CASE_ROWS, documents, add_conflicting_columns
from tests.rows import values


def generate_phrases(seed: int) -> str:
    """Generate synthetic text in which each word is determined by the next or previous word."""
    rng = random.Random(seed)
    return " ".join(f"left{i} right{i}" for i in rng.choices(range(20), k=30))


@pytest.fixture
def network() -> WindowNetwork:
    net = WindowNetwork(
        NetworkConfig(reach=2, embedding_size=3, hidden_size=5, n_classes=3), n_words=11
    )
    net.values[:] = np.random.default_rng(1).normal(0, 0.5, len(net.values))
    return net


@pytest.fixture(scope="module")
def model(spark):
    settings = MaskedTrainingSettings(
        n_merges=2, epochs=2, task_windows=5000, minibatch=128, rate=0.3
    )
    return train_masked_model(
        documents((n, generate_phrases(n)) for n in range(400)).repartition(4), settings
    )


def test_probabilities_sum_to_one(network):
    windows = np.array([[11, 3, word, 0, 7] for word in reversed(range(11))])
    assert np.exp(-network.losses(windows)).sum() == pytest.approx(1, rel=1e-5)


def test_gradient_matches_finite_differences(network):
    windows = np.random.default_rng(2).integers(0, 11, (6, 5))
    gradient = WindowNetwork(network.architecture, network.n_words)
    network.losses(windows, gradient)

    def compute_perturbed_loss(step: np.ndarray) -> float:
        return (
            WindowNetwork(network.architecture, network.n_words, network.values + step)
            .losses(windows)
            .sum()
        )

    numerical_gradient = [
        (compute_perturbed_loss(step) - compute_perturbed_loss(-step)) / 0.002
        for step in 0.001 * np.eye(len(network.values))
    ]
    np.testing.assert_allclose(gradient.values, numerical_gradient, atol=0.005)


@pytest.fixture
def large_network() -> WindowNetwork:
    net = WindowNetwork(
        NetworkConfig(reach=2, embedding_size=3, hidden_size=5), n_words=20_001
    )
    net.values[:] = np.random.default_rng(1).normal(0, 0.5, len(net.values))
    return net


def build_candidate_windows(*context: int, n_words: int) -> np.ndarray:
    return np.insert(np.tile(context, (n_words, 1)), 2, np.arange(n_words), axis=1)


def test_hierarchical_softmax_probabilities_sum_to_one(large_network):
    windows = build_candidate_windows(20_001, 3, 0, 7, n_words=20_001)[::-1]
    assert np.exp(-large_network.losses(windows)).sum() == pytest.approx(1, rel=1e-5)


def test_untrained_hierarchical_softmax_predicts_unigram_distribution():
    counts = 1_000_000 // np.arange(1, 20_002)
    losses = WindowNetwork.untrained(NetworkConfig(), counts).losses(
        build_candidate_windows(1, 2, 3, 4, n_words=len(counts))
    )
    np.testing.assert_allclose(np.exp(-losses), counts / counts.sum(), rtol=1e-4)


def test_hierarchical_softmax_gradient_matches_finite_differences(large_network):
    windows = np.random.default_rng(2).integers(0, 6, (9, 5))
    windows[:, 2] = [0, 40, 700, 701, 20_000, 20_000, 19_999, 19_990, 19_900]
    network_args = large_network.architecture, large_network.n_words
    gradient = WindowNetwork(*network_args)
    large_network.losses(windows, gradient)

    def compute_perturbed_losses(param_index: int, step: float) -> np.ndarray:
        perturbed = WindowNetwork(*network_args, large_network.values)
        perturbed.values[param_index] += step
        return perturbed.losses(windows)

    nonzero_indices = np.flatnonzero(gradient.values)
    numerical_gradient = [
        (compute_perturbed_losses(i, 0.001) - compute_perturbed_losses(i, -0.001)).sum()
        / 0.002
        for i in nonzero_indices
    ]
    assert gradient.word_weights[20_000].any()
    np.testing.assert_allclose(
        gradient.values[nonzero_indices], numerical_gradient, atol=0.005
    )


def test_sparse_adagrad_updates_match_dense_updates(large_network):
    minibatches = np.random.default_rng(3).integers(0, 20_001, (3, 2000, 5))
    network_args = large_network.architecture, large_network.n_words
    expected = WindowNetwork(*network_args, large_network.values)
    gradient = WindowNetwork(*network_args)
    squared_grad_sum = 1
    for windows in minibatches:
        expected.losses(windows, gradient)
        squared_grad_sum += np.square(gradient.values)
        expected.values -= 0.1 * gradient.values / np.sqrt(squared_grad_sum)
    assert large_network.learn(iter(minibatches), 0.1) == 6000
    np.testing.assert_allclose(large_network.values, expected.values, atol=1e-4)


def test_prediction_memory_does_not_scale_with_vocabulary_size():
    def measure_peak_bytes(n_words: int) -> int:
        network = WindowNetwork(NetworkConfig(), n_words)
        windows = np.full((1024, 5), n_words - 1)
        network.losses(windows)
        tracemalloc.start()
        network.losses(windows)
        peak = tracemalloc.get_traced_memory()[1]
        tracemalloc.stop()
        return peak

    assert measure_peak_bytes(400_000) < 1.5 * measure_peak_bytes(20_000)


def test_model_shuffle_size_scales_linearly_with_corpus_size():
    def estimate_shuffle_per_window(n_words: int) -> float:
        counts = np.full(n_words, 5000)
        return MaskedTrainingSettings().n_tasks(counts) * n_words / counts.sum()

    assert estimate_shuffle_per_window(1_000_000) == pytest.approx(
        estimate_shuffle_per_window(20_000), rel=0.05
    )


def test_vocabulary_counts_every_word(spark):
    vocabulary = build_vocabulary(
        documents([(1, "b A a, c"), (2, "d b a " + "x" * 99)]), min_count=2
    )
    assert list(zip(vocabulary.words.to_pylist(), vocabulary.counts)) == [
        ("", 4),
        ("a", 3),
        ("b", 2),
    ]
    assert vocabulary.n_rare == 3


def test_vocabulary_grows_with_number_of_frequent_words(spark):
    text = " ".join(f"word{i}" for i in range(20_000))
    docs_df = documents([(1, text), (2, f"{text} once")])
    vocabulary = train_masked_model(
        docs_df, MaskedTrainingSettings(min_count=2, n_merges=1)
    ).vocabulary
    assert (len(vocabulary.words), vocabulary.n_rare) == (20_001, 1)


def test_scores_rare_words_by_frequency(spark):
    common_text = " ".join(f"word{i}" for i in range(17_000))
    model = train_masked_model(
        documents(
            enumerate([common_text] * 4 + ["thrice twice once thrice twice thrice"])
        )
    )
    texts = [
        "unseen word1 unseen",
        "once word1 unseen",
        "twice word1 once",
        "thrice word1 thrice",
    ]
    scored_df = score_documents(documents([*enumerate(texts), (3, texts[3])]), model)
    unseen_score, *rare_scores = (
        score for _, score in values(scored_df, "doc_id", "log_likelihood")
    )
    assert [math.exp(score - unseen_score) for score in rare_scores] == pytest.approx(
        [1, 2, 9, 9], rel=1e-4
    )


def test_every_word_is_a_training_target_once(spark, monkeypatch):
    original_total = likelihood._total
    target_counts = []

    def spy_total(updates):
        totals = original_total(updates)
        target_counts.append(totals[-1])
        return totals

    monkeypatch.setattr(likelihood, "_total", spy_total)
    train_masked_model(
        documents([(0, "short"), *((n, generate_phrases(n)) for n in range(1, 8))])
    )
    assert sum(target_counts) == 1 + 7 * 60


def test_predicts_held_out_text_from_bidirectional_context(model):
    text = generate_phrases(-12345)
    shuffled = " ".join(random.Random(3).sample(text.split(), 60))
    n_words, log_likelihoods = model.score(pa.array([text, shuffled]))
    original_perplexity, shuffled_perplexity = np.exp(-log_likelihoods / n_words)
    # With one-sided context, every other word would have 20 equally likely candidates.
    assert original_perplexity < 1.5 < math.sqrt(20) < 40 < shuffled_perplexity


def test_score_is_sum_of_per_word_log_likelihoods(model):
    texts = ["left1 right1 unseen left2", "", "right3"]
    vocab_words = model.vocabulary.words.to_pylist()
    padding = [len(model.vocabulary.words)] * 2
    for text, actual in zip(texts, model.score(pa.array(texts))[1]):
        ids = [
            *padding,
            *(
                vocab_words.index(word if word in vocab_words else "")
                for word in text.split()
            ),
            *padding,
        ]
        expected = -sum(
            model.network.losses(np.array([ids[i : i + 5]]))[0]
            for i in range(len(ids) - 4)
        )
        assert actual == pytest.approx(expected, rel=1e-4)


def test_scores_every_word_in_sample_corpus(spark, sample_dir, sample_documents):
    actual = values(pseudo_likelihoods(spark, sample_dir))
    word_counts = {
        doc_id: len(re.findall(r"[^\W_]+", row["text"]))
        for doc_id, row in sample_documents.items()
    }
    assert {doc_id: n_words for doc_id, n_words, *_ in actual} == word_counts
    assert all(1 < perplexity < math.inf for *_, perplexity in actual)


def test_training_and_scoring_handle_edge_case_rows(spark):
    docs_df = add_conflicting_columns(documents(EDGE_CASE_ROWS), "n_words word stretch")
    scored_df = score_documents(docs_df, train_masked_model(docs_df))
    actual = values(
        scored_df, "doc_id", "n_words", "log_likelihood", "pseudo_perplexity"
    )
    assert Counter(doc_id for doc_id, *_ in actual) == Counter(
        doc_id for doc_id, _ in EDGE_CASE_ROWS
    )
    assert [row for row in actual if not row[1]] == [
        (doc_id, 0, 0, None) for doc_id in (-3, -2, -1)
    ]
    assert actual[-1][1] == 80_000


def test_model_trained_on_empty_corpus_returns_zero_log_likelihood(spark):
    empty_model = train_masked_model(documents([]))
    assert [column.tolist() for column in empty_model.score(pa.array(["a b"]))] == [
        [2],
        [0],
    ]
    assert score_documents(documents([]), empty_model).isEmpty()
