"""Tests for tokenization and harmonic bin packing, including an exact round trip."""

import random
import zlib
from collections import Counter, defaultdict
from itertools import accumulate, count

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from ratehouse.llm.packing import (
    PackingSettings,
    Piece,
    assemble_sequences,
    pack_documents,
    assign_to_sequences,
)
from ratehouse.llm.queries import TOKENIZER_FILE, packed_pieces
from ratehouse.llm.tokens import Encoder
from tests.llm.texts import EDGE_CASE_ROWS, documents, add_conflicting_columns
from tests.rows import values


@pytest.fixture(scope="module")
def tokenizer_file(tokenizer_dir) -> str:
    return str(tokenizer_dir / TOKENIZER_FILE)


def reference_token_ids(tokenizer_file, texts) -> list[list[int]]:
    encodings = Tokenizer.from_file(str(tokenizer_file)).encode_batch(
        list(texts), add_special_tokens=False
    )
    return [encoding.ids for encoding in encodings]


@pytest.mark.parametrize("name", [TOKENIZER_FILE, "byte_bpe_50k.json"])
@pytest.mark.parametrize("memory_bytes", [0, 1 << 20])
def test_encoder_matches_reference_tokenizer(tokenizer_dir, name, memory_bytes):
    rng = random.Random(1)
    alphabet = [
        *"aB1'sΣİé,. \t\n\v\f\r\x1c\x85\xa0\u0301\u3000😀",
        "<|endoftext|>",
        "'ll",
    ]
    texts = [text or "" for _, text in EDGE_CASE_ROWS] + [
        "".join(rng.choices(alphabet, k=20)) for _ in range(500)
    ]
    encoder = Encoder((tokenizer_dir / name).read_text(), memory_bytes)
    for batch in ([""], texts[:200], texts):
        assert [
            ids.tolist() for ids in encoder.encode(pa.array(batch))
        ] == reference_token_ids(tokenizer_dir / name, batch)


@pytest.mark.parametrize("n_words", [1, 255, 256, 257, 1000])
@pytest.mark.parametrize("last_word", ["plain", "~", "a~", "~~", "\xa0"])
def test_batch_encoding_preserves_per_word_token_ids(tokenizer_dir, n_words, last_word):
    texts = [f"word{i}" for i in range(n_words - 1)] + [last_word]
    encoder = Encoder((tokenizer_dir / TOKENIZER_FILE).read_text())
    assert [
        ids.tolist() for ids in encoder.encode(pa.array(texts))
    ] == reference_token_ids(tokenizer_dir / TOKENIZER_FILE, texts)


@pytest.mark.parametrize(
    "packing",
    [
        PackingSettings(),
        PackingSettings(100, 5, slack=1.0),
        PackingSettings(7, 24, slack=0.0),
        PackingSettings(64, 1),
    ],
)
def test_sequence_of_size_class_k_contains_k_pieces_of_that_class(packing):
    rng = random.Random(2)
    lengths = [
        1,
        2047,
        2048,
        2049,
        4096,
        *(int(rng.lognormvariate(5, 1.2)) + 1 for _ in range(400)),
    ]
    input_pieces = [
        Piece(doc_id, length, 0, np.arange(length))
        for doc_id, length in enumerate(lengths)
    ]
    sequences = defaultdict(list)
    token_ids_by_doc = defaultdict(list)
    for piece, sequence_id, offset, size_class in assign_to_sequences(
        input_pieces, packing, count()
    ):
        assert offset == sum(sequences[sequence_id, size_class])
        assert piece.ids[0] == piece.start
        sequences[sequence_id, size_class].append(len(piece.ids))
        token_ids_by_doc[piece.doc_id] += piece.ids.tolist()
    assert [sorted(token_ids_by_doc[doc_id]) for doc_id in range(len(lengths))] == [
        list(range(length)) for length in lengths
    ]
    for (_, size_class), sizes in sequences.items():
        assert sum(sizes) <= packing.capacity
        if size_class < packing.n_classes:
            assert [packing.capacity // size for size in sizes] == [
                size_class
            ] * size_class


def test_packs_sample_corpus_losslessly_with_little_padding(
    spark, sample_dir, sample_documents, tokenizer_file
):
    encoded = reference_token_ids(
        tokenizer_file, (row["text"] for row in sample_documents.values())
    )
    token_ids_by_doc = {
        doc_id: np.array([*ids, 1], "<u4")
        for doc_id, ids in zip(sample_documents, encoded)
    }
    packed_token_counts = Counter()
    sequences = defaultdict(list)
    for doc_id, start, length, checksum, doc_tokens, sequence_id, offset, _ in values(
        packed_pieces(spark, sample_dir)
    ):
        assert (start, doc_tokens) == (
            packed_token_counts[doc_id],
            len(token_ids_by_doc[doc_id]),
        )
        assert checksum == zlib.crc32(token_ids_by_doc[doc_id][start : start + length])
        packed_token_counts[doc_id] += length
        sequences[sequence_id].append((offset, length))
    assert packed_token_counts == {
        doc_id: len(ids) for doc_id, ids in token_ids_by_doc.items()
    }
    for pieces in sequences.values():
        offsets, lengths = zip(*sorted(pieces))
        assert offsets == (0, *accumulate(lengths[:-1]))
        assert sum(lengths) <= 2048
    assert packed_token_counts.total() > 0.98 * 2048 * len(sequences)


def test_edge_case_rows_round_trip_through_sequences(spark, tokenizer_file):
    docs_df = (
        documents(EDGE_CASE_ROWS)
        .repartition(3, "doc_id")
        .sortWithinPartitions("doc_id")
    )
    docs_df = add_conflicting_columns(docs_df, "ids start offset")
    packed_df = pack_documents(docs_df, tokenizer_file, end_id=1)
    sequences = {}
    for sequence_id, n_tokens, _, ids in values(
        assemble_sequences(packed_df, pad_id=70_000)
    ):
        sequences[sequence_id] = np.frombuffer(ids, "<u4").tolist()
        assert sequences[sequence_id][n_tokens:] == [70_000] * (
            0 if n_tokens.bit_count() == 1 else 2048 - n_tokens
        )
    actual = Counter(
        (doc_id, start + i, sequences[sequence_id][offset + i])
        for doc_id, start, length, _, sequence_id, offset, *_ in values(packed_df)
        for i in range(length)
    )
    encoded = reference_token_ids(
        tokenizer_file, (text or "" for _, text in EDGE_CASE_ROWS)
    )
    assert actual == Counter(
        (row[0], *token)
        for row, ids in zip(EDGE_CASE_ROWS, encoded)
        for token in enumerate([*ids, 1])
    )


def test_plan_has_no_shuffle_and_handles_empty_input(
    spark, sample_dir, tokenizer_file, plan_of
):
    assert "Exchange" not in plan_of(packed_pieces(spark, sample_dir))
    assert pack_documents(documents([]), tokenizer_file, end_id=1).isEmpty()
