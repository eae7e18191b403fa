"""Toxicity scoring with a weighted lexicon, using Aho-Corasick matching on normalised text.

A text's score is the sigmoid of its weighted matches per hundred words. The lexicon starts from a few seed terms.
Training on labelled documents adds words and stems in those documents' languages and fits all weights.
"""

from collections import Counter
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass
from functools import cached_property

import ahocorasick
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ratehouse.frames import lookup_side, written
from ratehouse.llm.corpus import text_or_empty
from ratehouse.llm.folding import fold_text
from ratehouse.llm.tasks import with_text_annotations, map_partitions, slice_by_bytes

# Common English insults. A trailing * makes the term a prefix match.
SEED_TERMS = (
    "asshole*",
    "bastard",
    "bitch*",
    "cretin*",
    "dumbass*",
    "fuck*",
    "go to hell",
    "idiot*",
    "imbecile*",
    "jackass*",
    "kill yourself",
    "moron*",
    "piece of shit",
    "scumbag*",
    "shithead*",
    "stupid",
)
# Harmless phrases that contain an insult.
ALLOWLIST_PHRASES = (
    "bastard file",
    "bastard sword",
    "cretinism",
    "idiot light",
    "idiot proof",
    "idiotype",
    "keep it simple stupid",
    "no stupid questions",
    "not stupid",
    "pathetic fallacy",
    "soap scum",
    "trash bag",
    "trash bin",
    "trash can",
)
SEED_WEIGHT = 8.0
SEED_BIAS = -6.0
# Smoothing term added to every word count, to limit the effect of one match in a very short text.
PRIOR_WORDS = 100
THRESHOLD = 0.5

_ALLOWLIST_MARKER = -1


@dataclass(frozen=True)
class Lexicon:
    """Weights by word, stem or phrase, plus allowlisted phrases within which matches are ignored."""

    weights: Mapping[str, float]
    exceptions: Sequence[str] = ALLOWLIST_PHRASES
    bias: float = SEED_BIAS

    @cached_property
    def _automaton(self) -> ahocorasick.Automaton:
        automaton = ahocorasick.Automaton()
        for index, term in [
            *enumerate(self.weights),
            *((_ALLOWLIST_MARKER, phrase) for phrase in self.exceptions),
        ]:
            if (pattern := _term_to_pattern(term)).strip():
                automaton.add_word(pattern, (index, len(pattern)))
        automaton.make_automaton()
        return automaton

    @cached_property
    def _entries(self) -> list[tuple[str, float]]:
        return list(self.weights.items())

    def densities(self, text: str) -> dict[int, float]:
        """Return the smoothed matches per hundred words of each matched term, keyed by its index in ``weights``."""
        folded = fold_text(text)
        matches = list(self._automaton.iter(folded)) if len(self._automaton) else []
        counts, allowlist_start = Counter(), len(folded)
        # Scan right to left, longest first, so an allowlisted phrase is seen before the matches inside it.
        for end, length, index in sorted(
            ((end, length, index) for end, (index, length) in matches), reverse=True
        ):
            if index == _ALLOWLIST_MARKER:
                allowlist_start = min(allowlist_start, end - length)
            elif end - length < allowlist_start:
                counts[index] += 1
        n_words = folded.count(" ") - 1
        return {
            index: 100 * count / (n_words + PRIOR_WORDS)
            for index, count in sorted(counts.items())
        }

    def judge(self, text: str) -> tuple[float, list[str]]:
        """Return the text's toxicity score and matched terms."""
        matches = [
            (*self._entries[index], density)
            for index, density in self.densities(text).items()
        ]
        weighted_sum = sum(weight * density for _, weight, density in matches)
        return float(_sigmoid(self.bias + weighted_sum)), [
            term for term, _, _ in matches
        ]


SEED_LEXICON = Lexicon(dict.fromkeys(SEED_TERMS, SEED_WEIGHT))


@dataclass(frozen=True)
class LexiconTrainingSettings:
    """Settings for training a lexicon on at most ``max_examples`` labelled documents, sampled by hash.

    Candidates are words, and their stems of ``stem_lengths``, that occur in at least ``min_texts`` toxic texts with
    a lift of at least ``min_lift`` over clean texts. The top ``max_terms`` by G-test are weighted by logistic
    regression. Regularisation spreads the weight for a heavily duplicated toxic text so thinly that its incidental
    words get zero weight.
    """

    max_examples: int = 50_000
    max_terms: int = 20_000
    stem_lengths: tuple[int, ...] = (4, 5, 6)
    longest_word: int = 40
    min_texts: int = 2
    min_lift: float = 4.0
    l1: float = 0.05
    l2: float = 0.02
    steps: int = 400


def _term_to_pattern(term: str) -> str:
    return fold_text(term).rstrip() if term.endswith("*") else fold_text(term)


def _sigmoid(logit: np.ndarray | float) -> np.ndarray | float:
    return np.exp(-np.logaddexp(0, -logit))


def _g_test_term(observed: Column, expected: Column) -> Column:
    return F.when(observed > 0, observed * F.ln(observed / expected)).otherwise(0)


def _drop_redundant_stems(
    doc_counts: Mapping[str, int], stem_lengths: Sequence[int]
) -> list[str]:
    """Drop each stem that matches no more toxic texts than a word or longer stem that starts with it.

    Otherwise ``pathetic`` would share its weight with ``path*``, making the word "path" a false positive.
    """
    redundant_stems = {
        stem
        for term, count in doc_counts.items()
        for stem in (f"{term.rstrip('*')[:length]}*" for length in stem_lengths)
        if stem != term and doc_counts.get(stem) == count
    }
    return [term for term in doc_counts if term not in redundant_stems]


def _select_candidate_terms(
    examples: DataFrame, n_toxic: int, n_clean: int, settings: LexiconTrainingSettings
) -> list[str]:
    def extract_terms(text: str) -> list[str]:
        words = {
            word
            for word in fold_text(text).split()
            if len(word) <= settings.longest_word
        }
        stems = {
            word[:length]
            for length in settings.stem_lengths
            for word in words
            if len(word) >= length
        }
        return [*words, *(f"{stem}*" for stem in stems)]

    def count_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[list]:
        for chunk in (
            batch[rows] for batch in batches for rows in slice_by_bytes(batch["text"])
        ):
            clean, toxic = Counter(), Counter()
            for row in chunk.to_pylist():
                (toxic if row["toxic"] else clean).update(extract_terms(row["text"]))
            terms = list(clean.keys() | toxic.keys())
            yield [
                terms,
                [toxic.get(term, 0) for term in terms],
                [clean.get(term, 0) for term in terms],
            ]

    schema = pa.schema({"term": pa.string(), "toxic": pa.int32(), "clean": pa.int32()})
    counts = (
        map_partitions(examples, count_terms, schema)
        .groupBy("term")
        .sum("toxic", "clean")
        .toDF(*schema.names)
    )
    toxic, clean = F.col("toxic"), F.col("clean")
    doc_fraction = (toxic + clean) / (n_toxic + n_clean)
    likelihood_ratio = _g_test_term(toxic, doc_fraction * n_toxic) + _g_test_term(
        clean, doc_fraction * n_clean
    )
    candidates = counts.filter(
        (toxic >= settings.min_texts)
        & (toxic / n_toxic >= settings.min_lift * clean / n_clean)
    )
    top_terms = candidates.orderBy(likelihood_ratio.desc(), "term").take(
        settings.max_terms
    )
    return _drop_redundant_stems(
        {row["term"]: row["toxic"] for row in top_terms}, settings.stem_lengths
    )


def _fit_weights(
    examples: pa.Table,
    min_weights: np.ndarray,
    bias: float,
    settings: LexiconTrainingSettings,
) -> np.ndarray:
    """Minimise the regularised logistic loss with Adam, subject to ``min_weights``. Return the weights, then the bias."""
    row_idx = pc.list_parent_indices(examples["terms"]).to_numpy()
    term_idx, density = (
        pc.list_flatten(examples[name]).to_numpy() for name in ("terms", "densities")
    )
    toxic = examples["toxic"].to_numpy()
    count = examples["count"].to_numpy()
    initial = np.append(min_weights, bias)
    lower_bounds = np.append(min_weights, -np.inf)
    params = initial.copy()
    first_moment = np.zeros_like(initial)
    second_moment = np.zeros_like(initial)
    for step in range(settings.steps):
        errors = count * (
            _sigmoid(
                params[-1]
                + np.bincount(row_idx, params[term_idx] * density, len(toxic))
            )
            - toxic
        )
        gradient = np.append(
            np.bincount(term_idx, errors[row_idx] * density, len(min_weights))
            + settings.l1,
            errors.sum(),
        )
        gradient += settings.l2 * (params - initial)
        first_moment += 0.2 * (gradient - first_moment)
        second_moment += 0.1 * (gradient**2 - second_moment)
        params = np.maximum(
            lower_bounds,
            params
            - 0.3
            * (1 - step / settings.steps)
            * first_moment
            / (np.sqrt(second_moment) + 1e-9),
        )
    return params


def learn_lexicon(
    docs: DataFrame,
    labels: DataFrame,
    seed: Lexicon = SEED_LEXICON,
    settings: LexiconTrainingSettings = LexiconTrainingSettings(),
) -> Lexicon:
    """Extend ``seed`` by training on ``labels`` (``doc_id``, ``toxic`` as 0 or 1). Seed weights can only increase.

    Null labels and ids are ignored, and conflicting labels for an id resolve to toxic. Returns the seed unchanged if
    either class has no examples. The corpus is scanned once, to materialise the examples in the shared directory.
    """
    unique_labels = (
        labels.select("doc_id", "toxic")
        .dropna()
        .groupBy("doc_id")
        .agg(F.expr("max(int(toxic)) as toxic"))
    )
    sampled_labels = lookup_side(
        unique_labels.orderBy(F.xxhash64("doc_id"), "doc_id").limit(
            settings.max_examples
        )
    )
    examples = docs.select("doc_id", text_or_empty().alias("text")).join(
        sampled_labels, "doc_id"
    )
    examples = written(examples.drop("doc_id"), "labelled-texts")
    n_toxic, n_clean = examples.selectExpr(
        "count_if(toxic = 1)", "count_if(toxic = 0)"
    ).first()
    if not (n_toxic and n_clean):
        return seed

    seed_patterns = set(map(_term_to_pattern, seed.weights))
    new_terms = [
        term
        for term in _select_candidate_terms(examples, n_toxic, n_clean, settings)
        if _term_to_pattern(term) not in seed_patterns
    ]
    unfitted = Lexicon(
        {**seed.weights, **dict.fromkeys(new_terms, 0.0)}, seed.exceptions
    )

    def extract_features(texts: pa.Array) -> list:
        densities = [unfitted.densities(text) for text in texts.to_pylist()]
        return [
            [list(by_term) for by_term in densities],
            [list(by_term.values()) for by_term in densities],
        ]

    schema = pa.schema(
        {"terms": pa.list_(pa.int32()), "densities": pa.list_(pa.float64())}
    )
    features = (
        with_text_annotations(examples, extract_features, schema)
        .groupBy("terms", "densities", "toxic")
        .count()
    )
    features = (
        features.withColumn("order", F.xxhash64(*features.columns))
        .toArrow()
        .sort_by("order")
    )
    *weights, bias = _fit_weights(
        features, np.array(list(unfitted.weights.values())), seed.bias, settings
    ).tolist()
    return Lexicon(
        {term: weight for term, weight in zip(unfitted.weights, weights) if weight > 0},
        seed.exceptions,
        bias,
    )


def score_toxicity(docs: DataFrame, lexicon: Lexicon = SEED_LEXICON) -> DataFrame:
    """Add ``toxicity`` (0 to 1) and the ``toxic_terms`` matched in the full text, without a shuffle.

    A null or empty text scores the same as any text with no matches. Learned terms are reported in normalised form.
    """
    schema = pa.schema({"toxicity": pa.float64(), "toxic_terms": pa.list_(pa.string())})
    return with_text_annotations(
        docs, lambda texts: zip(*map(lexicon.judge, texts.to_pylist())), schema
    )


def drop_toxic(
    docs: DataFrame, lexicon: Lexicon = SEED_LEXICON, threshold: float = THRESHOLD
) -> DataFrame:
    """Return the rows that score below ``threshold``, preserving the input columns."""
    scored = score_toxicity(docs.select("text", F.struct("*").alias("row")), lexicon)
    return scored.filter(F.col("toxicity") < threshold).select("row.*")
