"""Language identification using a nearest-centroid classifier with several TF-IDF centroids per language.

Each text is represented as a unit vector of hashed character n-grams of its letters. Spherical k-means fits a few
centroids per language to cover different registers, scripts and text lengths. A text that is further from its nearest
centroid than nearly all of that centroid's training examples is rejected as an unknown language.
"""

import sys
import unicodedata
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ratehouse.frames import lookup_side
from ratehouse.llm.tasks import (
    with_text_annotations,
    map_partitions,
    prepare_task_schema,
)
from ratehouse.llm.words import to_code_points

UNDETERMINED = "und"

_GAP, _MARK, _LETTER = range(3)
_HASH_MULTIPLIER = np.uint32(0x9E3779B1)
_KMEANS_STEPS = 10
_COSINE_DIGITS = 10


@dataclass(frozen=True)
class LanguageSettings:
    """Settings for text vectorization and centroid fitting.

    Document frequencies are computed over all labelled texts. Centroids are fitted on at most ``max_examples`` texts
    per language, sampled by hash. A text is rejected if its similarity to the nearest centroid is below ``tolerance``
    times the ``outlier_share`` quantile of the similarities of that centroid's training examples.
    """

    longest_ngram: int = 3
    hash_bits: int = 14
    centroids_per_language: int = 4
    max_examples: int = 1000
    outlier_share: float = 0.02
    tolerance: float = 0.75


@cache
def _build_character_classes() -> np.ndarray:
    class_by_category = {"L": _LETTER, "M": _MARK}
    categories = map(unicodedata.category, map(chr, range(sys.maxunicode + 1)))
    return np.array(
        [class_by_category.get(category[0], _GAP) for category in categories], np.uint8
    )


def ngram_counts(
    text: str, settings: LanguageSettings
) -> tuple[np.ndarray, np.ndarray]:
    """Return the hash buckets and counts of a text's n-grams, or empty arrays if it has no letters.

    The text is lowercased, and each run of non-word characters is collapsed to a single space.
    """
    codes = to_code_points(f" {text.lower()} ")
    char_classes = _build_character_classes()[codes]
    if char_classes.max() < _LETTER:
        return np.empty(0, np.intp), np.empty(0, np.intp)
    in_word = char_classes != _GAP
    codes = np.where(in_word, codes, np.uint32(ord(" ")))[
        np.concatenate([[True], in_word[1:] | in_word[:-1]])
    ]
    hashes = [codes * _HASH_MULTIPLIER]
    for offset in range(1, settings.longest_ngram):
        hashes.append((hashes[-1][:-1] ^ codes[offset:]) * _HASH_MULTIPLIER)
    counts = np.bincount(np.concatenate(hashes) >> (32 - settings.hash_bits))
    buckets = np.flatnonzero(counts > 0)
    return buckets, counts[buckets]


def tfidf_vector(
    text: str, idf: np.ndarray, settings: LanguageSettings
) -> tuple[np.ndarray, np.ndarray]:
    """Return a text's hash buckets and L2-normalized TF-IDF weights, using sublinear term frequency."""
    buckets, counts = ngram_counts(text, settings)
    weights = (1 + np.log(counts)) * idf[buckets]
    return buckets, weights / np.linalg.norm(weights)


@dataclass(frozen=True)
class LanguageModel:
    """Fitted IDF weights and centroids, with a language and rejection distance for each column of ``centroids``."""

    settings: LanguageSettings
    idf: np.ndarray
    centroids: np.ndarray
    languages: list[str]
    reaches: list[float]

    def classify(self, text: str) -> tuple[str, str, float]:
        """Return the predicted language (``und`` if rejected), the nearest language and its cosine similarity."""
        buckets, weights = tfidf_vector(text, self.idf, self.settings)
        if not len(buckets) or not self.languages:
            return UNDETERMINED, UNDETERMINED, 0.0
        # Round to preserve ties: the last bit of a matrix product can differ between identical columns.
        cosines = np.round(weights @ self.centroids[buckets], _COSINE_DIGITS)
        nearest = int(cosines.argmax())
        language = self.languages[nearest]
        cosine = min(1.0, float(cosines[nearest]))
        return (
            language if 1 - cosine <= self.reaches[nearest] else UNDETERMINED,
            language,
            cosine,
        )


def _inverse_document_frequencies(
    texts: DataFrame, settings: LanguageSettings
) -> np.ndarray:
    n_buckets = 1 << settings.hash_bits

    def count_doc_frequencies(batches: Iterator[pa.RecordBatch]) -> Iterator[list]:
        frequencies = np.zeros(n_buckets, np.int64)
        n_texts = 0
        for batch in batches:
            n_texts += batch.num_rows
            for text in batch["text"].to_pylist():
                frequencies[ngram_counts(text, settings)[0]] += 1
        counts = np.append(frequencies, n_texts)
        yield [np.flatnonzero(counts), counts[counts > 0]]

    partial_counts = map_partitions(
        texts, count_doc_frequencies, pa.schema({"bucket": pa.int64(), "n": pa.int64()})
    )
    totals = np.zeros(n_buckets + 1)
    for bucket, total in partial_counts.groupBy("bucket").sum("n").collect():
        totals[bucket] = total
    return 1 + np.log((1 + totals[-1]) / (1 + totals[:-1]))


def _sample_examples(labelled_docs: DataFrame, max_examples: int) -> DataFrame:
    """Sample about ``max_examples`` distinct rows per language without moving all its rows to one partition."""
    language_counts = lookup_side(labelled_docs.groupBy("lang").count())
    hashed_docs = labelled_docs.join(language_counts, "lang").withColumn(
        "draw", F.xxhash64("doc_id", "text")
    )
    return (
        hashed_docs.filter(F.pmod("draw", "count") < max_examples)
        .select("lang", "draw", "text")
        .distinct()
    )


def spherical_kmeans(vectors: np.ndarray, k: int) -> np.ndarray:
    """Assign unit vectors to at most ``k`` clusters by cosine similarity, seeded with the first ``k`` vectors."""
    centroids = vectors[:k]
    for _ in range(_KMEANS_STEPS):
        _, clusters = np.unique(
            (vectors @ centroids.T).argmax(axis=1), return_inverse=True
        )
        sums = np.eye(clusters.max() + 1, dtype=vectors.dtype)[clusters].T @ vectors
        centroids = sums / np.linalg.norm(sums, axis=1, keepdims=True)
    return clusters


def _fit_centroids(examples: pa.Table, settings: LanguageSettings) -> Iterator[dict]:
    has_letters = pc.greater(pc.list_value_length(examples["buckets"]), 0)
    examples = examples.filter(has_letters).sort_by("draw")[: settings.max_examples]
    if not examples.num_rows:
        return
    vectors = np.zeros((examples.num_rows, 1 << settings.hash_bits), np.float32)
    for vector, buckets, weights in zip(
        vectors, examples["buckets"].to_numpy(), examples["weights"].to_numpy()
    ):
        vector[buckets] = weights
    clusters = spherical_kmeans(vectors, settings.centroids_per_language)
    for cluster in range(clusters.max() + 1):
        members = vectors[clusters == cluster]
        cluster_sum = members.sum(axis=0)
        # Leave-one-out similarity mimics an unseen text. A singleton is compared with the rest of its language.
        reference_sum = cluster_sum if len(members) > 1 else vectors.sum(axis=0)
        dot_products = members @ reference_sum
        cosines = (dot_products - 1) / np.sqrt(
            np.maximum(reference_sum @ reference_sum - 2 * dot_products + 1, 1)
        )
        max_dist = 1 - settings.tolerance * float(
            np.quantile(cosines, settings.outlier_share)
        )
        lang = examples["lang"][0].as_py()
        yield {
            "lang": lang,
            "cluster": cluster,
            "reach": max_dist,
            "centroid": cluster_sum / np.linalg.norm(cluster_sum),
        }


def fit_language_model(
    docs: DataFrame, settings: LanguageSettings = LanguageSettings()
) -> LanguageModel:
    """Fit a model on rows with non-null ``text`` and ``lang``. Each language is clustered in a separate task."""
    labelled_docs = docs.select("doc_id", "text", "lang").dropna(
        subset=["text", "lang"]
    )
    idf = _inverse_document_frequencies(labelled_docs.select("text"), settings)

    def vectorize(texts: pa.Array) -> list:
        buckets, weights = zip(
            *(tfidf_vector(text, idf, settings) for text in texts.to_pylist())
        )
        return [
            [row.astype(np.int32) for row in buckets],
            [row.astype(np.float32) for row in weights],
        ]

    vector_schema = pa.schema(
        {"buckets": pa.list_(pa.int32()), "weights": pa.list_(pa.float32())}
    )
    examples = _sample_examples(labelled_docs, settings.max_examples)
    vectors = with_text_annotations(examples, vectorize, vector_schema).drop("text")
    schema = pa.schema(
        {
            "lang": pa.string(),
            "cluster": pa.int32(),
            "reach": pa.float64(),
            "centroid": vector_schema[1].type,
        }
    )
    centroids = vectors.groupBy("lang").applyInArrow(
        lambda group: pa.Table.from_pylist(
            list(_fit_centroids(group, settings)), schema
        ),
        prepare_task_schema(vectors, schema),
    )
    centroid_table = centroids.toArrow().sort_by(
        [("lang", "ascending"), ("cluster", "ascending")]
    )
    matrix = np.array(list(centroid_table["centroid"].to_numpy()), np.float64).T.copy()
    return LanguageModel(
        settings,
        idf,
        matrix,
        centroid_table["lang"].to_pylist(),
        centroid_table["reach"].to_pylist(),
    )


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Add ``language`` (``und`` if rejected), ``nearest_language`` and ``similarity`` (0 to 1), using the full text.

    Both language columns are ``und`` and the similarity is 0 if the text is null or has no letters, or if the model
    had no training examples. Ties are broken alphabetically by language. No shuffle is required.
    """
    schema = pa.schema(
        {
            "language": pa.string(),
            "nearest_language": pa.string(),
            "similarity": pa.float64(),
        }
    )
    return with_text_annotations(
        docs, lambda texts: zip(*map(model.classify, texts.to_pylist())), schema
    )
