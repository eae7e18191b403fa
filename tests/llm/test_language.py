"""Tests for language identification, including accuracy on held-out documents."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from ratehouse.llm.corpus import in_fold, read_table
from ratehouse.llm.language import (
    UNDETERMINED,
    LanguageModel,
    LanguageSettings,
    fit_language_model,
    identify_languages,
    ngram_counts,
)
from ratehouse.llm.queries import document_languages
from tests.llm.texts import EDGE_CASE_ROWS, documents, add_conflicting_columns
from tests.rows import make_df, values


@pytest.fixture(scope="module")
def model(spark, sample_dir):
    return fit_language_model(
        read_table(spark, sample_dir, "documents"), LanguageSettings(max_examples=100)
    )


def test_ngrams_ignore_case_and_separator_characters():
    plain, noisy = (
        ngram_counts(text, LanguageSettings()) for text in ("ab é", "\nAB, 12 É!")
    )
    np.testing.assert_array_equal(plain, noisy)
    assert plain[1].sum() == 6 + 5 + 4


def test_classifies_held_out_documents_without_label_leakage(
    spark, sample_dir, sample_documents, tmp_path
):
    predictions = values(document_languages(spark, sample_dir))
    held_out = [
        (lang == sample_documents[doc_id]["lang"], rejected)
        for doc_id, is_held_out, lang, _, rejected in predictions
        if is_held_out
    ]
    accuracy, rejection_rate = np.mean(held_out, axis=0)
    assert len(held_out) > 200
    assert accuracy > 0.98
    assert rejection_rate < 0.03
    assert all(0 <= score <= 1 for *_, score, _ in predictions)

    corrupted_label = F.when(in_fold(2, n_folds=4), "xx").otherwise(F.col("lang"))
    relabelled_df = read_table(spark, sample_dir, "documents").withColumn(
        "lang", corrupted_label
    )
    relabelled_df.write.parquet(f"{tmp_path}/documents.parquet")
    assert values(document_languages(spark, str(tmp_path))) == predictions


def test_each_language_has_multiple_unit_norm_centroids(model):
    assert all(model.languages.count(lang) > 1 for lang in ("de", "en", "es", "fr"))
    np.testing.assert_allclose(np.linalg.norm(model.centroids, axis=0), 1, rtol=1e-5)


@pytest.mark.parametrize(
    "text",
    [
        "Это совсем другой язык. " * 20,
        "hyvää yötä kaikki ystävät ja kylmä kyykky " * 20,
    ],
)
def test_rejects_unknown_language(model, text):
    language, nearest, _ = model.classify(text)
    assert language == UNDETERMINED != nearest


def test_classification_uses_end_of_long_text(model, sample_documents):
    french = " ".join(
        row["text"] for row in sample_documents.values() if row["lang"] == "fr"
    )
    assert model.classify("the and " + "1 " * 100_000 + french[:3000])[0] == "fr"


def test_returns_prediction_for_every_edge_case_row(spark, model):
    predictions_df = identify_languages(
        add_conflicting_columns(documents(EDGE_CASE_ROWS), "language similarity"), model
    )
    assert predictions_df.count() == len(EDGE_CASE_ROWS)
    no_letters_df = predictions_df.filter(F.col("nearest_language") == UNDETERMINED)
    assert values(no_letters_df, "doc_id", "language", "similarity") == [
        (doc_id, UNDETERMINED, 0) for doc_id in range(-4, 0)
    ]
    assert identify_languages(documents([]), model).isEmpty()


def test_fits_model_with_few_or_no_examples(spark):
    rows = [(1, "aaa", "a"), (1, "aaa", "a"), (None, "bbb", "b"), (2, "bbb", "c")]
    rows += [(3, None, "d"), (4, "1", "e"), (5, "x", None)]
    labelled_df = add_conflicting_columns(
        make_df("doc_id bigint, text string, lang string", rows), "count draw buckets"
    )
    small_model = fit_language_model(labelled_df)
    assert [small_model.classify(text)[0] for text in ("aa", "bbb")] == ["a", "b"]
    assert fit_language_model(labelled_df.limit(0)).classify("aaa") == (
        UNDETERMINED,
        UNDETERMINED,
        0,
    )


def test_similarity_ties_resolve_to_first_language():
    settings = LanguageSettings(hash_bits=8)
    for seed in range(100):
        centroid = np.random.default_rng(seed).random((256, 1))
        centroids = np.tile(centroid / np.linalg.norm(centroid), 5)
        tied_model = LanguageModel(
            settings, np.ones(256), centroids, list("abcde"), [1] * 5
        )
        assert tied_model.classify("one text for all")[0] == "a"
