"""Word shape features, such as ``Aaaa`` or ``000-0000``, for sequence tagging. Each line of text is one sequence."""

import re
from functools import lru_cache
from string import ascii_lowercase, ascii_uppercase, digits
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from ratehouse.llm.words import concat_as_bytes, to_string_array, find_word_spans

# Context words that signal either PII or a non-PII number. Each is a separate feature, matched case-insensitively.
CUE_WORDS = (
    "account",
    "address",
    "am",
    "api_key",
    "at",
    "bearer",
    "call",
    "card",
    "checksum",
    "commit",
    "dear",
    "dot",
    "dr",
    "fax",
    "frau",
    "herr",
    "host",
    "iban",
    "invoice",
    "ip",
    "is",
    "isbn",
    "key",
    "madame",
    "mobile",
    "monsieur",
    "mr",
    "mrs",
    "ms",
    "name",
    "number",
    "order",
    "passport",
    "password",
    "phone",
    "prof",
    "regards",
    "secret",
    "signed",
    "sr",
    "sra",
    "ssn",
    "tel",
    "token",
    "version",
)
SEPARATORS = bytes(range(33)) + b"!\"#$%&'*,;<=>?[\\]^`{|}~"
TRAILING_PUNCTUATION = ".:"

_NON_ASCII_BYTES = bytes(range(128, 256))
_BYTE_TO_SHAPE = bytes.maketrans(
    (ascii_uppercase + digits + ascii_lowercase).encode() + _NON_ASCII_BYTES,
    b"A" * 26 + b"0" * 10 + b"a" * (26 + 128),
)
_MAX_SHAPE_LENGTH = 64


class TokenShapes(NamedTuple):
    """Token types for a batch of texts, with per-type features and byte offsets into the concatenated ``content``."""

    content: bytes
    text_starts: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    types: np.ndarray
    type_features: list[tuple[str, ...]]
    line_bounds: np.ndarray


@lru_cache(maxsize=1 << 16)
def shape_features(shape: str) -> tuple[str, ...]:
    """Return the tagger's feature names for a shape, from its overall pattern to individual character classes."""
    stripped = shape.rstrip(TRAILING_PUNCTUATION)
    char_classes = "".join(sorted(set(stripped)))
    features = [
        "token",
        "outline=" + re.sub(r"(.)\1+", r"\1", stripped)[:12],
        "pattern=" + re.sub(r"([aA])\1+", r"\1", stripped)[:24],
        f"kinds={char_classes}",
        f"kinds={char_classes},length={len(stripped).bit_length()}",
        *(f"has={char_class}" for char_class in char_classes),
    ]
    if "0" in stripped:
        n_digits = min(stripped.count("0"), 20)
        n_transitions = min(len(re.findall("0[aA]", stripped)), 3)
        features += [
            f"digits={n_digits}",
            f"quartets={n_digits // 4}",
            f"switches={n_transitions}",
        ]
    return (*features, f"closed={shape[-1]}") if stripped != shape else tuple(features)


def extract_token_shapes(texts: pa.Array) -> TokenShapes:
    """Tokenize texts and extract shape features. Python code runs once per distinct shape, never per token."""
    content, text_starts = concat_as_bytes(texts)
    starts, ends = find_word_spans(content, SEPARATORS)
    shapes = to_string_array(
        content.translate(_BYTE_TO_SHAPE, SEPARATORS), ends - starts
    ).dictionary_encode()
    words = to_string_array(content.translate(None, SEPARATORS).lower(), ends - starts)
    cue_indices = pc.index_in(
        pc.ascii_rtrim(words, TRAILING_PUNCTUATION), value_set=pa.array(CUE_WORDS)
    )
    types = pc.coalesce(cue_indices, pc.add(shapes.indices, len(CUE_WORDS))).to_numpy()
    type_features = [
        (*shape_features("a" * len(word)), f"cue={word}") for word in CUE_WORDS
    ]
    type_features += [
        shape_features(shape[:_MAX_SHAPE_LENGTH])
        for shape in shapes.dictionary.to_pylist()
    ]
    line_ends = np.flatnonzero(np.frombuffer(content, np.uint8) == ord("\n"))
    line_bounds = np.union1d([0], np.searchsorted(starts, line_ends))
    return TokenShapes(
        content, text_starts, starts, ends, types, type_features, line_bounds
    )
