"""Queries that run each operator with its default settings on a full table in ``data_dir``."""

import os
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ratehouse.llm import (
    chat,
    contamination,
    language,
    likelihood,
    line_chunks,
    neighbours,
    pii,
    simhash,
    toxicity,
)
from ratehouse.llm.corpus import in_fold, read_documents, read_table
from ratehouse.llm.packing import pack_documents
from ratehouse.llm.pii_examples import create_labelled_df
from ratehouse.llm.pii_patterns import FORMAT_KINDS
from ratehouse.session import work_folder

TOKENIZER_FILE = "word_bpe_49k.json"
END_OF_DOCUMENT_ID = 1
QUERY_ID_DIVISOR = 20
N_NEIGHBOURS = 20


def _is_language_holdout() -> Column:
    return in_fold(2, n_folds=4)


def _is_toxicity_holdout() -> Column:
    return in_fold(0, n_folds=5)


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, scored by cosine similarity.

    The model is trained on the three quarters of documents that are not ``held_out``. ``rejected`` flags texts too
    dissimilar to the predicted language for the prediction to be reliable.
    """
    docs = read_documents(spark, data_dir)
    is_holdout = _is_language_holdout()
    return language.identify_languages(
        docs, language.fit_language_model(docs.filter(~is_holdout))
    ).select(
        "doc_id",
        is_holdout.alias("held_out"),
        F.col("nearest_language").alias("lang_pred"),
        F.col("similarity").alias("score"),
        (F.col("language") == language.UNDETERMINED).alias("rejected"),
    )


def near_duplicate_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's hexadecimal SimHash fingerprint and the minimum id in its near-duplicate group."""
    groups = simhash.near_duplicate_groups(read_documents(spark, data_dir))
    return groups.withColumn(
        "fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    )


def learn_corpus_lexicon(spark: SparkSession, data_dir: str) -> toxicity.Lexicon:
    """Learn a toxicity lexicon from the training split (four fifths) of ``labels``."""
    labels = read_table(spark, data_dir, "labels").filter(~_is_toxicity_holdout())
    return toxicity.learn_lexicon(read_documents(spark, data_dir), labels)


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's toxicity score, predicted label and contributing terms."""
    return toxicity.score_toxicity(
        read_documents(spark, data_dir), learn_corpus_lexicon(spark, data_dir)
    ).select(
        "doc_id",
        _is_toxicity_holdout().alias("held_out"),
        F.col("toxicity").alias("score"),
        (F.col("toxicity") >= toxicity.THRESHOLD).cast("int").alias("predicted"),
        F.array_join("toxic_terms", ",").alias("terms"),
    )


def personal_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's PII spans as ``kind:start:end``. The counts and digest cover only pattern matches."""

    def serialize_spans(spans: Column) -> Column:
        return F.array_join(
            F.transform(
                spans, lambda span: F.concat_ws(":", span.kind, span.start, span.end)
            ),
            ",",
        )

    def count_spans(kind: str) -> Column:
        return (
            F.size(F.filter(pattern_spans, lambda span: span["kind"] == kind))
            .cast("long")
            .alias(f"n_{kind}")
        )

    pattern_spans = F.filter("personal_data", lambda span: span["by_format"])
    return pii.find_personal_data(
        read_documents(spark, data_dir), pii.train_tagger(create_labelled_df(spark))
    ).select(
        "doc_id",
        *map(count_spans, FORMAT_KINDS),
        F.sha2(serialize_spans(pattern_spans), 256).alias("base_sha256"),
        serialize_spans(F.col("personal_data")).alias("spans"),
    )


def pseudo_likelihoods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's pseudo-likelihood with a masked language model trained on the full corpus."""
    docs = read_documents(spark, data_dir).select("doc_id", "text")
    return likelihood.score_documents(docs, likelihood.train_masked_model(docs)).drop(
        "text"
    )


def pack_with_checksums(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Pack documents with the corpus tokenizer (from ``$TOKENIZER_DIR`` by default) and add ``ids_crc32``."""
    tokenizer_file = Path(tokenizer_dir or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)
    return pack_documents(docs, str(tokenizer_file), END_OF_DOCUMENT_ID).select(
        "doc_id",
        "start",
        "length",
        F.crc32("ids").alias("ids_crc32"),
        "doc_tokens",
        "sequence_id",
        "offset",
        "size_class",
        "ids",
    )


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document piece's placement in the training sequences, with a checksum instead of token ids."""
    return pack_with_checksums(read_table(spark, data_dir, "documents")).drop("ids")


def deduplicated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove line chunks that appear earlier in the corpus and report how much was removed per document."""
    deduplicated = line_chunks.remove_duplicate_chunks(
        read_table(spark, data_dir, "documents").select("doc_id", "text")
    )
    return deduplicated.withColumn("n_removed_chunks", F.size("removed_chunks")).drop(
        "removed_chunks"
    )


def rotated_conversations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Render each conversation from every participant's perspective, with its loss mask as ``start:end`` spans."""
    perspectives = chat.rotate_perspectives(
        read_table(spark, data_dir, "conversations")
    )
    spans = F.transform(
        "loss_mask", lambda span: F.concat_ws(":", span["start"], span["end"])
    )
    return perspectives.withColumn("loss_mask", F.array_join(spans, ","))


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's overlap with ``benchmark`` and a digest of the matching item ids."""
    overlap = contamination.benchmark_overlap(
        read_documents(spark, data_dir), read_table(spark, data_dir, "benchmark")
    )
    return overlap.select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("item_ids").cast("long").alias("n_items"),
        F.sha2(F.array_join("item_ids", ","), 256).alias("items_sha256"),
        "contaminated",
    )


def embedding_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find 20 approximate nearest neighbours by inner product for every 20th id in ``embeddings``, excluding itself."""
    embeddings = read_table(spark, data_dir, "embeddings")
    index = neighbours.build_vector_index(
        embeddings, work_folder(spark, "vector-index")
    )
    return neighbours.nearest_neighbours(
        index, embeddings.filter(F.col("vec_id") % QUERY_ID_DIVISOR == 0), N_NEIGHBOURS
    )
