"""Vectorised word tokenization on UTF-8 bytes, without creating a Python object per word."""

from string import ascii_lowercase, ascii_uppercase
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

from ratehouse.llm.tasks import sizes_to_offsets

WHITE_SPACE = b" \t\n\v\f\r"
ASCII_NON_ALPHANUMERIC = bytes(code for code in range(128) if not chr(code).isalnum())


class TokenizedTexts(NamedTuple):
    """The words of a batch of texts, in order. The words of text ``i`` are ``values[bounds[i]:bounds[i + 1]]``."""

    values: pa.StringArray
    bounds: np.ndarray


def concat_as_bytes(texts: pa.Array) -> tuple[bytes, np.ndarray]:
    """Concatenate the texts with a newline after each, returning the bytes and the start offsets."""
    encoded = texts.cast(pa.binary()).to_pylist()
    return b"\n".join([*encoded, b""]), sizes_to_offsets(
        [len(text) + 1 for text in encoded]
    )


def find_word_spans(content: bytes, separators: bytes) -> tuple[np.ndarray, np.ndarray]:
    """Return the start and exclusive end offsets of each maximal run of non-separator bytes."""
    in_word = np.frombuffer(
        content.translate(bytes(code not in separators for code in range(256))),
        dtype=bool,
    )
    boundaries = np.flatnonzero(np.diff(in_word, prepend=False, append=False))
    return boundaries[0::2], boundaries[1::2]


def to_string_array(content: bytes | np.ndarray, sizes: np.ndarray) -> pa.StringArray:
    """Build a zero-copy string array from consecutive slices of ``content`` with the given sizes."""
    offsets = sizes_to_offsets(sizes).astype(np.int32)
    return pa.StringArray.from_buffers(
        len(sizes), pa.py_buffer(offsets), pa.py_buffer(content)
    )


def split_words(
    texts: pa.Array, separators: bytes, lower_ascii: bool = False
) -> TokenizedTexts:
    """Split texts on ``separators``, which must be ASCII characters and include the newline."""
    content, text_starts = concat_as_bytes(texts)
    starts, ends = find_word_spans(content, separators)
    word_bytes = content.translate(None, separators)
    values = to_string_array(
        word_bytes.lower() if lower_ascii else word_bytes, ends - starts
    )
    return TokenizedTexts(values, np.searchsorted(starts, text_starts))


def tokenize(texts: pa.Array) -> TokenizedTexts:
    """Split texts on non-alphanumeric ASCII characters and lowercase the ASCII letters."""
    return split_words(texts, ASCII_NON_ALPHANUMERIC, lower_ascii=True)


def tokenize_column(text: Column) -> Column:
    """Return a column expression that produces the same words as ``tokenize``."""
    lowercased = F.translate(text, ascii_uppercase, ascii_lowercase)
    return F.regexp_extract_all(
        lowercased, F.lit(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"), 0
    )


def to_code_points(text: str) -> np.ndarray:
    """Convert a text to an array of Unicode code points."""
    return np.frombuffer(text.encode("utf-32-le"), dtype=np.uint32)
