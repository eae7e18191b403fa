"""Harmonic bin packing of tokenized documents into training sequences.

A piece whose length is in ``(capacity / (k + 1), capacity / k]`` belongs to size class ``k``, and a sequence of that
class holds exactly ``k`` pieces. This requires no search, coordination or shuffle: each task packs its own partition
in a single pass, buffering one incomplete sequence per size class.
"""

from collections import defaultdict
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import count, islice
from pathlib import Path
from typing import Any, NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type

from ratehouse.llm.corpus import text_or_empty
from ratehouse.llm.tasks import map_partitions, slice_by_bytes
from ratehouse.llm.tokens import worker_encoder

_TOKEN_ID_DTYPE = np.dtype("<u4")
_NUMERIC_COLUMNS = (
    "start",
    "length",
    "doc_tokens",
    "sequence_id",
    "offset",
    "size_class",
)
_BYTES_PER_BATCH = 4 << 20
_ROWS_PER_BATCH = 1024


@dataclass(frozen=True)
class PackingSettings:
    """Settings for the sequence length and the trade-off between padding and splitting.

    A piece is not split if the padding in its sequence slot is at most ``slack`` times its document's length.
    Otherwise it is split to exactly fill a slot of the next size class, and the remainder is reclassified. Class
    ``n_classes`` takes all shorter pieces, plus any still buffered at the end, and concatenates them across sequences.
    """

    capacity: int = 2048
    n_classes: int = 24
    slack: float = 0.02


class Piece(NamedTuple):
    """A contiguous slice of one document's token ids, beginning at token offset ``start``."""

    doc_id: Any
    doc_tokens: int
    start: int
    ids: np.ndarray

    def cut(self, length: int) -> tuple["Piece", "Piece"]:
        """Split into the first ``length`` token ids and the remainder."""
        return self._replace(ids=self.ids[:length]), self._replace(
            start=self.start + length, ids=self.ids[length:]
        )


class Placement(NamedTuple):
    """The assignment of a piece to an offset in a sequence."""

    piece: Piece
    sequence_id: int
    offset: int
    size_class: int


def split_into_size_classes(
    remaining: Piece, settings: PackingSettings
) -> Iterator[Piece]:
    """Split a document into pieces that each nearly fill a slot of their size class."""
    while length := len(remaining.ids):
        size_class = settings.capacity // length
        within_slack = (
            size_class > 0
            and settings.capacity / size_class - length
            <= settings.slack * remaining.doc_tokens
        )
        skip_split = within_slack or size_class >= max(1, settings.n_classes - 1)
        piece, remaining = remaining.cut(
            length if skip_split else settings.capacity // (size_class + 1)
        )
        yield piece


def assign_to_sequences(
    documents: Iterable[Piece], settings: PackingSettings, sequence_ids: Iterator[int]
) -> Iterator[Placement]:
    """Pack documents into sequences in input order."""
    pending_by_class: dict[int, list[Piece]] = defaultdict(list)
    open_sequence_id, open_offset = None, settings.capacity

    def pack_contiguously(remaining: Piece) -> Iterator[Placement]:
        nonlocal open_sequence_id, open_offset
        while len(remaining.ids):
            if open_offset == settings.capacity:
                open_sequence_id, open_offset = next(sequence_ids), 0
            head, remaining = remaining.cut(settings.capacity - open_offset)
            yield Placement(head, open_sequence_id, open_offset, settings.n_classes)
            open_offset += len(head.ids)

    def pack_in_size_class(piece: Piece, size_class: int) -> Iterator[Placement]:
        pending_by_class[size_class].append(piece)
        if len(pending_by_class[size_class]) == size_class:
            sequence_id, offset = next(sequence_ids), 0
            for pending_piece in pending_by_class.pop(size_class):
                yield Placement(pending_piece, sequence_id, offset, size_class)
                offset += len(pending_piece.ids)

    for document in documents:
        for piece in split_into_size_classes(document, settings):
            size_class = settings.capacity // len(piece.ids)
            yield from (
                pack_in_size_class(piece, size_class)
                if size_class < settings.n_classes
                else pack_contiguously(piece)
            )
    for pending_pieces in pending_by_class.values():
        for piece in pending_pieces:
            yield from pack_contiguously(piece)


def _placement_to_row(placement: Placement) -> tuple:
    piece, *sequence_fields = placement
    return (
        piece.doc_id,
        piece.start,
        len(piece.ids),
        piece.doc_tokens,
        *sequence_fields,
        piece.ids.tobytes(),
    )


def pack_documents(
    docs: DataFrame,
    tokenizer_file: str,
    end_id: int,
    settings: PackingSettings = PackingSettings(),
) -> DataFrame:
    """Tokenize each row's text, append ``end_id``, and assign every token to exactly one piece of one sequence.

    Returns one row per piece with ``doc_id``, ``start``, ``length``, ``doc_tokens``, ``sequence_id``, ``offset``,
    ``size_class`` and ``ids`` (little-endian uint32). Null or empty text produces only ``end_id``, and duplicate rows
    are packed separately. Sequence ids are unique but not consecutive. Task retries are deterministic if the input
    order is stable, as it is for file sources; sort shuffled input within its partitions.
    """
    tokenizer_broadcast = docs.sparkSession.sparkContext.broadcast(
        Path(tokenizer_file).read_text(encoding="utf-8")
    )

    def tokenize_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[Piece]:
        encoder = worker_encoder(tokenizer_broadcast.value)
        for batch in batches:
            for row_slice in slice_by_bytes(batch["text"], _BYTES_PER_BATCH):
                for doc_id, ids in zip(
                    batch["doc_id"][row_slice].to_pylist(),
                    encoder.encode(batch["text"][row_slice]),
                ):
                    yield Piece(
                        doc_id,
                        len(ids) + 1,
                        0,
                        np.append(ids, end_id).astype(_TOKEN_ID_DTYPE),
                    )

    def pack_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[list]:
        rows = map(
            _placement_to_row,
            assign_to_sequences(
                tokenize_batches(batches),
                settings,
                count(TaskContext.get().partitionId() << 32),
            ),
        )
        while batch_rows := list(islice(rows, _ROWS_PER_BATCH)):
            yield list(zip(*batch_rows))

    id_field = ("doc_id", to_arrow_type(docs.schema["doc_id"].dataType))
    schema = pa.schema(
        [
            id_field,
            *[(name, pa.int64()) for name in _NUMERIC_COLUMNS],
            ("ids", pa.binary()),
        ]
    )
    return map_partitions(
        docs.select("doc_id", text_or_empty().alias("text")), pack_partition, schema
    )


def assemble_sequences(
    pieces: DataFrame, pad_id: int, capacity: int = PackingSettings.capacity
) -> DataFrame:
    """Concatenate pieces into sequences with ``sequence_id``, ``n_tokens``, piece start ``offsets`` and ``ids``.

    Sequences are padded to ``capacity`` unless their token count is a power of two.
    """
    sorted_pieces = F.sort_array(F.collect_list(F.struct("offset", "ids")))
    sequences = pieces.groupBy("sequence_id").agg(
        F.sum("length").alias("n_tokens"), sorted_pieces.alias("pieces")
    )
    n_tokens = F.col("n_tokens")
    padded_length = (
        F.when(F.bit_count(n_tokens) == 1, n_tokens).otherwise(capacity).cast("int")
    )
    ids = F.aggregate(
        "pieces.ids", F.lit(b""), lambda acc, piece_ids: F.concat(acc, piece_ids)
    )
    padded_ids = F.rpad(
        ids,
        padded_length * _TOKEN_ID_DTYPE.itemsize,
        F.lit(np.array(pad_id, _TOKEN_ID_DTYPE).tobytes()),
    )
    return sequences.select(
        "sequence_id",
        "n_tokens",
        F.col("pieces.offset").alias("offsets"),
        padded_ids.alias("ids"),
    )
