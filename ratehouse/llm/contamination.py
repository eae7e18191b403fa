"""Detect benchmark contamination in training documents using phrase search over a positional index."""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ratehouse.frames import with_columns_once
from ratehouse.llm.corpus import key_texts_by_row, filter_by_row_keys, text_or_empty
from ratehouse.llm.postings import PositionalIndex, build_index, locate_phrases
from ratehouse.llm.words import tokenize_column
from ratehouse.session import work_folder


@dataclass(frozen=True)
class OverlapRule:
    """Contamination criteria. A word is a hit if it lies within a match of a benchmark n-gram of ``window`` words.

    A match may contain up to ``slop`` inserted words. A document is contaminated if at least 1 / ``one_in`` of its
    words are hits.
    """

    window: int = 13
    slop: int = 0
    one_in: int = 20


def extract_benchmark_ngrams(benchmark: DataFrame, ngram_size: int) -> DataFrame:
    """Return each item's word n-grams as phrases keyed by item id. An item shorter than ``ngram_size`` is one phrase."""
    item_id = F.coalesce(F.col("item_id").cast("string"), F.lit(""))
    items = with_columns_once(
        benchmark.select(item_id.alias("phrase_id"), "text"),
        words=tokenize_column(text_or_empty()),
    )
    starts = F.sequence(
        F.lit(1), F.greatest(F.size("words") - ngram_size + 1, F.lit(1))
    )
    ngrams = F.transform(starts, lambda start: F.slice("words", start, ngram_size))
    return items.select("phrase_id", F.explode(ngrams).alias("terms"))


def measure_overlap(
    index: PositionalIndex, benchmark: DataFrame, rule: OverlapRule = OverlapRule()
) -> DataFrame:
    """Return ``doc_id``, ``n_words``, ``n_hit``, the matched ``item_ids`` and ``contaminated`` for each indexed row.

    ``benchmark`` has ``item_id`` and ``text`` columns. Item ids are returned as sorted strings, with null mapped to
    the empty string, and rows sharing an id count as one item. Null texts and texts with no words never match.
    """
    matches = locate_phrases(
        index, extract_benchmark_ngrams(benchmark, rule.window), rule.slop
    )
    matches_by_doc = matches.groupBy("segment", "begins").agg(
        F.collect_set(F.struct("start", "end")).alias("spans"),
        F.collect_set("phrase_id").alias("item_ids"),
    )
    hit_positions = F.array_distinct(
        F.flatten(
            F.transform(
                "spans", lambda span: F.sequence(span["start"], span["end"] - 1)
            )
        )
    )
    overlap = index.documents.join(
        matches_by_doc, ["segment", "begins"], "left"
    ).select(
        "doc_id",
        "n_words",
        F.zeroifnull(F.array_size(hit_positions)).cast("long").alias("n_hit"),
        F.sort_array(F.coalesce("item_ids", F.array())).alias("item_ids"),
    )
    n_hit = F.col("n_hit")
    return overlap.withColumn(
        "contaminated", (n_hit > 0) & (rule.one_in * n_hit >= F.col("n_words"))
    )


def benchmark_overlap(
    docs: DataFrame, benchmark: DataFrame, rule: OverlapRule = OverlapRule()
) -> DataFrame:
    """Index ``docs`` in the shared folder and run ``measure_overlap``. For several benchmarks, reuse an index instead."""
    return measure_overlap(
        build_index(docs, work_folder(docs.sparkSession, "postings")), benchmark, rule
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, rule: OverlapRule = OverlapRule()
) -> DataFrame:
    """Drop contaminated rows, preserving all columns. Each row is evaluated on its own text."""
    return filter_by_row_keys(
        docs,
        benchmark_overlap(key_texts_by_row(docs), benchmark, rule).filter(
            "contaminated"
        ),
        listed=False,
    )
