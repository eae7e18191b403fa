"""Near-duplicate detection using SimHash fingerprints of word shingles."""

from dataclasses import dataclass
from itertools import islice, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from ratehouse.frames import written
from ratehouse.llm.components import find_connected_components
from ratehouse.llm.corpus import key_texts_by_row, filter_by_row_keys
from ratehouse.llm.gray_index import IndexLayout, find_near_duplicate_edges
from ratehouse.llm.tasks import with_text_annotations

HASH_SEED = 42

_SHINGLE_BATCH_SIZE = np.iinfo(np.uint16).max


@dataclass(frozen=True)
class SimHashSettings:
    """Settings for the shingle size and the maximum Hamming distance between near-duplicate fingerprints."""

    shingle_words: int = 4
    max_distance: int = 4


def compute_fingerprint(text: bytes, shingle_words: int) -> int:
    """Return a text's SimHash as a signed integer: the bits set in over half of its shingles' XXH64 hashes.

    The text is ASCII-lowercased and split on ASCII whitespace. Shingles are space-joined words, weighted by frequency.
    A text shorter than ``shingle_words`` words is a single shingle, and a text with no words has fingerprint 0.
    """
    words = text.lower().split()
    width = min(shingle_words, len(words))
    shingles = map(
        b" ".join, zip(*(islice(words, offset, None) for offset in range(width)))
    )
    hashes = map(xxh64_intdigest, shingles, repeat(HASH_SEED))
    bit_weights = np.zeros(64, np.int64)
    while len(hash_batch := np.fromiter(islice(hashes, _SHINGLE_BATCH_SIZE), "<u8")):
        set_bit_counts = (
            np.unpackbits(hash_batch.view(np.uint8))
            .reshape(-1, 64)
            .sum(axis=0, dtype=np.uint16)
        )
        bit_weights += 2 * set_bit_counts.astype(np.int64) - len(hash_batch)
    return int.from_bytes(np.packbits(bit_weights > 0), "little", signed=True)


def _materialize_fingerprints(docs: DataFrame, shingle_words: int) -> DataFrame:
    """Materialize each row's ``doc_id`` and ``fingerprint`` so that the texts are read only once."""

    def fingerprint_batch(texts: pa.Array) -> list:
        return [
            [
                compute_fingerprint(text, shingle_words)
                for text in texts.cast(pa.binary()).to_pylist()
            ]
        ]

    fingerprints = with_text_annotations(
        docs.select("doc_id", "text"),
        fingerprint_batch,
        pa.schema({"fingerprint": pa.int64()}),
    )
    return written(fingerprints.drop("text"), "fingerprints")


def _find_duplicate_components(
    fingerprints: DataFrame, max_distance: int, shape: IndexLayout
) -> DataFrame:
    """Return the ``component_id`` of each ``fingerprint`` whose connected component has multiple rows.

    Singleton components are omitted, so the cost after the index search scales with the number of duplicates.
    """
    fingerprint_groups = fingerprints.groupBy("fingerprint").agg(
        F.min("doc_id").alias("first_id"), F.count("*").alias("n_rows")
    )
    fingerprint_groups = written(fingerprint_groups, "fingerprint-classes")
    edges = find_near_duplicate_edges(
        fingerprint_groups.select("fingerprint"), max_distance, shape
    )
    labels = find_connected_components(edges).withColumnRenamed("node", "fingerprint")
    duplicate_groups = fingerprint_groups.join(labels, "fingerprint", "left").filter(
        "label is not null or n_rows > 1"
    )
    # Materialize both sides of the next join so that adaptive query execution can split a skewed component.
    duplicate_groups = written(
        duplicate_groups.withColumn("label", F.coalesce("label", "fingerprint")),
        "shared-classes",
    )
    component_ids = written(
        duplicate_groups.groupBy("label").agg(F.min("first_id").alias("component_id")),
        "component-ids",
    )
    return duplicate_groups.join(component_ids, "label").select(
        "fingerprint", "component_id"
    )


def near_duplicate_groups(
    docs: DataFrame,
    settings: SimHashSettings = SimHashSettings(),
    shape: IndexLayout = IndexLayout(),
) -> DataFrame:
    """Return each row's ``doc_id``, ``fingerprint`` and ``component_id``, the minimum id in its connected component.

    Null, empty and blank texts share fingerprint 0. ``component_id`` is null only if all ids in the component are.
    Fingerprints are deduplicated before indexing.
    """
    fingerprints = _materialize_fingerprints(docs, settings.shingle_words)
    groups = fingerprints.join(
        _find_duplicate_components(fingerprints, settings.max_distance, shape),
        "fingerprint",
        "left",
    )
    return groups.select(
        "doc_id",
        "fingerprint",
        F.coalesce("component_id", "doc_id").alias("component_id"),
    )


def drop_near_duplicates(
    docs: DataFrame,
    settings: SimHashSettings = SimHashSettings(),
    shape: IndexLayout = IndexLayout(),
) -> DataFrame:
    """Keep one copy of the lowest-id row (nulls first) in each near-duplicate group, preserving all columns."""
    fingerprints = _materialize_fingerprints(
        key_texts_by_row(docs), settings.shingle_words
    )
    members = fingerprints.join(
        _find_duplicate_components(fingerprints, settings.max_distance, shape),
        "fingerprint",
    )
    key_counts = members.groupBy(
        "doc_id", F.expr("doc_id = component_id as stays")
    ).count()
    duplicate_keys = written(
        key_counts.filter("not stays or count > 1"), "near-duplicates"
    )
    deduplicated = filter_by_row_keys(
        docs, duplicate_keys.filter("stays"), listed=True
    ).dropDuplicates(["doc_id", "text"])
    return filter_by_row_keys(docs, duplicate_keys, listed=False).union(deduplicated)
