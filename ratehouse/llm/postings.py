"""A positional inverted index stored as a Parquet table, with phrase and proximity search.

The corpus is indexed in segments of a few megabytes of text, with one row per term and segment. Building the index
requires no shuffle, and even the most frequent term's posting list is split into bounded chunks across the cluster.
Positions are relative to the segment, with a gap after each document.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type

from ratehouse.frames import lookup_side, written
from ratehouse.llm.corpus import text_or_empty
from ratehouse.llm.tasks import (
    map_partitions,
    sizes_to_offsets,
    slice_by_bytes,
    prepare_task_schema,
)
from ratehouse.llm.words import tokenize

SEGMENT_BYTES = 8 << 20

# Positions are ascending within a posting list, so Parquet's delta encoding stores them in a few bits each.
_WRITE_OPTIONS = {"parquet.writer.version": "v2", "parquet.enable.dictionary": "false"}


@dataclass(frozen=True)
class PositionalIndex:
    """An index table with one row per term and segment, plus one row per document with a null term."""

    rows: DataFrame

    @classmethod
    def read(cls, spark: SparkSession, path: str) -> "PositionalIndex":
        """Load an index written by ``build_index``."""
        return cls(spark.read.parquet(path))

    @property
    def postings(self) -> DataFrame:
        """Posting lists with ``segment``, ``term``, the term frequency ``n`` in that segment, and ``positions``."""
        return self.rows.where(F.col("term").isNotNull()).select(
            "segment", "term", "n", "positions"
        )

    @property
    def documents(self) -> DataFrame:
        """Document metadata with ``segment``, ``begins`` (start position in the segment), ``doc_id`` and ``n_words``."""
        doc_rows = self.rows.where(F.col("begins") >= 0)
        return doc_rows.select(
            "segment", "begins", "doc_id", F.col("n").cast("long").alias("n_words")
        )


def _index_segment(
    segment_id: int, doc_ids: pa.Array, texts: pa.Array
) -> Iterator[dict]:
    words = tokenize(texts)
    n_words = np.diff(words.bounds)
    doc_indices = np.arange(len(texts))
    doc_starts = words.bounds[:-1] + doc_indices
    yield {
        "segment": np.full(len(texts), segment_id),
        "n": n_words,
        "begins": doc_starts,
        "doc_id": doc_ids,
    }

    encoded = words.values.dictionary_encode()
    term_ids = encoded.indices.to_numpy().astype(np.int64)
    term_counts = np.bincount(term_ids)
    sorted_postings = np.sort(
        term_ids << 32 | np.arange(len(term_ids)) + np.repeat(doc_indices, n_words)
    )
    positions = pa.ListArray.from_arrays(
        sizes_to_offsets(term_counts).astype(np.int32), sorted_postings.astype(np.int32)
    )
    yield {
        "segment": np.full(len(term_counts), segment_id),
        "n": term_counts,
        "term": encoded.dictionary,
        "positions": positions,
    }


def build_index(
    docs: DataFrame, path: str, segment_bytes: int = SEGMENT_BYTES
) -> PositionalIndex:
    """Index every word (see ``tokenize``) of every row and write the index to ``path``, which must not exist."""
    schema = pa.schema(
        {
            "segment": pa.int64(),
            "term": pa.string(),
            "n": pa.int32(),
            "positions": pa.list_(pa.int32()),
            "begins": pa.int32(),
            "doc_id": to_arrow_type(docs.schema["doc_id"].dataType),
        }
    )

    def index_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[list]:
        segments = (
            batch[row_slice]
            for batch in batches
            for row_slice in slice_by_bytes(batch["text"], segment_bytes)
        )
        for segment_id, segment in zip(
            count(TaskContext.get().partitionId() << 32), segments
        ):
            for columns in _index_segment(
                segment_id, segment["doc_id"], segment["text"]
            ):
                yield [
                    columns.get(field.name, pa.nulls(len(columns["n"]), field.type))
                    for field in schema
                ]

    index_df = map_partitions(
        docs.select("doc_id", text_or_empty().alias("text")), index_partition, schema
    )
    index_df.write.options(**_WRITE_OPTIONS).parquet(path)
    return PositionalIndex(docs.sparkSession.read.schema(index_df.schema).parquet(path))


def _seek_positions(positions: np.ndarray, targets: np.ndarray) -> np.ndarray:
    """Return the first position at or after each target, or the last position if there is none."""
    return positions.take(positions.searchsorted(targets), mode="clip")


def intersect_postings(
    posting_lists: Sequence[np.ndarray], slop: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the first and last position of each phrase match, given a sorted posting list per term.

    Candidate starts come from the rarest term and are filtered by the other terms in ascending frequency order, each
    shifted by its offset in the phrase. Long lists are therefore only binary-searched, and usually skipped entirely.
    """
    rarest_offset, *other_offsets = sorted(
        range(len(posting_lists)), key=lambda offset: len(posting_lists[offset])
    )
    starts = posting_lists[rarest_offset] - rarest_offset
    if slop and rarest_offset:
        starts = np.unique(starts[:, None] - np.arange(slop + 1, dtype=starts.dtype))
    for offset in other_offsets:
        gaps = _seek_positions(posting_lists[offset], starts + offset) - starts - offset
        starts = starts[(gaps >= 0) & (gaps <= (slop if offset else 0))]
        if not len(starts):
            return starts, starts
    if not slop:
        return starts, starts + len(posting_lists) - 1
    ends = starts
    for offset in range(1, len(posting_lists)):
        next_positions = _seek_positions(posting_lists[offset], ends + 1)
        is_match = (next_positions > ends) & (next_positions - starts - offset <= slop)
        starts = starts[is_match]
        ends = next_positions[is_match]
    return starts, ends


def _search_segment(
    index_rows: pa.Table, phrases: pa.Table, slop: int, schema: pa.Schema
) -> pa.Table:
    if not phrases.num_rows:
        return schema.empty_table()
    postings = index_rows.filter(index_rows["term"].is_valid())
    posting_lists = postings["positions"].combine_chunks()
    positions_by_term = dict(
        zip(
            postings["term"].to_numpy(),
            np.split(posting_lists.values.to_numpy(), posting_lists.offsets[1:-1]),
        )
    )
    empty_positions = np.empty(0, np.int32)
    phrase_terms = phrases["terms"].to_numpy()
    matches = [
        intersect_postings(
            [positions_by_term.get(term, empty_positions) for term in terms], slop
        )
        for terms in phrase_terms
    ]
    phrase_indices = np.repeat(
        np.arange(len(matches)), [len(starts) for starts, _ in matches]
    )
    starts, ends = map(np.concatenate, zip(*matches))

    doc_starts = np.sort(index_rows["begins"].drop_null().to_numpy())
    start_doc_offsets, end_doc_offsets = (
        doc_starts[doc_starts.searchsorted(positions, side="right") - 1]
        for positions in (starts, ends)
    )
    columns = [
        phrases["segment"].take(phrase_indices),
        start_doc_offsets,
        phrases["phrase_id"].take(phrase_indices),
    ]
    return pa.table(
        [*columns, starts - start_doc_offsets, ends + 1 - start_doc_offsets],
        schema=schema,
    ).filter(start_doc_offsets == end_doc_offsets)


def locate_phrases(
    index: PositionalIndex, phrases: DataFrame, slop: int = 0
) -> DataFrame:
    """Find matches like ``find_phrases``, but identify documents by ``segment`` and ``begins`` instead of ``doc_id``.

    Only the posting lists of the query terms are shuffled, by segment. Each phrase is routed only to the segments
    that contain its rarest term, measured by corpus-wide frequency.
    """
    phrases = written(phrases.select("phrase_id", "terms").distinct(), "phrases")
    phrase_terms = phrases.select("*", F.explode("terms").alias("term"))
    query_postings = index.postings.join(
        lookup_side(phrase_terms.select("term").distinct()), "term", "left_semi"
    )

    term_counts = written(query_postings.drop("positions"), "term-counts")
    frequencies = lookup_side(
        term_counts.groupBy("term").agg(F.sum("n").alias("frequency"))
    )
    rarest_term = F.min(F.struct("frequency", "term"))["term"].alias("term")
    phrases_with_rarest_term = (
        phrase_terms.join(frequencies, "term", "left")
        .groupBy("phrase_id", "terms")
        .agg(rarest_term)
    )
    routed_phrases = term_counts.join(
        lookup_side(phrases_with_rarest_term), "term"
    ).select("segment", "phrase_id", "terms")

    index_rows = query_postings.drop("n").unionByName(
        index.documents.select("segment", "begins"), allowMissingColumns=True
    )
    id_type = to_arrow_type(phrases.schema["phrase_id"].dataType)
    schema = pa.schema(
        {
            "segment": pa.int64(),
            "begins": pa.int32(),
            "phrase_id": id_type,
            "start": pa.int32(),
            "end": pa.int32(),
        }
    )
    segments = index_rows.groupBy("segment").cogroup(routed_phrases.groupBy("segment"))
    return segments.applyInArrow(
        lambda segment_rows, segment_phrases: _search_segment(
            segment_rows, segment_phrases, slop, schema
        ),
        prepare_task_schema(index_rows, schema),
    )


def find_phrases(
    index: PositionalIndex, phrases: DataFrame, slop: int = 0
) -> DataFrame:
    """Find all matches of ``phrases`` (``phrase_id``, ``terms``) as ``doc_id``, ``phrase_id``, ``start`` and ``end``.

    Terms must appear in order within one document, with at most ``slop`` intervening words in total; 0 requires an
    exact match. ``start`` and the exclusive ``end`` are zero-based word offsets in the document. Each start is
    reported once, with its earliest end. A phrase with no terms, or with a null term, matches nothing.
    """
    matches = locate_phrases(index, phrases, slop).join(
        index.documents, ["segment", "begins"]
    )
    return matches.select("doc_id", "phrase_id", "start", "end")
