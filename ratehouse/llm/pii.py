"""PII detection and redaction using regex patterns and a conditional random field (CRF) for what they miss.

The tagger uses word shapes and a few cue words in a window of two tokens on each side. It detects PII with no
verifiable format: national phone numbers, mistyped card numbers, obfuscated email addresses, secrets, and names
introduced by a cue word.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ratehouse.llm.crf import Crf, Sequences, train_crf
from ratehouse.llm.pii_patterns import Span, find_pattern_spans
from ratehouse.llm.tasks import with_text_annotations
from ratehouse.llm.word_shapes import (
    TRAILING_PUNCTUATION,
    TokenShapes,
    extract_token_shapes,
)

# BIO encoding: the kind at index k uses label 2k + 1 for a span's first token and 2k + 2 for the rest.
_OUTSIDE_LABEL = 0
_SPAN_TYPE = pa.struct(
    {
        "kind": pa.string(),
        "start": pa.int32(),
        "end": pa.int32(),
        "by_format": pa.bool_(),
    }
)


@dataclass(frozen=True)
class TaggerTrainingSettings:
    """Settings for training a tagger on at most ``max_examples`` labelled passages, sampled by hash."""

    max_examples: int = 5000
    reach: int = 2
    l2: float = 0.1
    steps: int = 80


def _build_sequences(tokens: TokenShapes, feature_ids: Mapping[str, int]) -> Sequences:
    features = np.zeros((len(tokens.type_features), len(feature_ids)), np.float32)
    for row, feature_names in zip(features, tokens.type_features):
        row[[feature_ids[name] for name in feature_names if name in feature_ids]] = 1
    return Sequences(tokens.types, features, tokens.line_bounds)


@dataclass(frozen=True)
class Tagger:
    """A trained CRF with its PII kinds and feature name-to-id mapping."""

    kinds: Sequence[str]
    feature_ids: Mapping[str, int]
    crf: Crf

    def tag(self, texts: pa.Array) -> list[list[Span]]:
        """Return each text's predicted spans in order. All lines of all texts are decoded in one batch."""
        tokens = extract_token_shapes(texts)
        labels = self.crf.decode(_build_sequences(tokens, self.feature_ids))
        kind_ids = (labels - 1) // 2
        is_continuation = np.append(
            (labels % 2 == 0) & (kind_ids == np.roll(kind_ids, 1)), False
        )
        is_continuation[tokens.line_bounds] = False
        first_tokens, last_tokens = (
            np.flatnonzero((labels != _OUTSIDE_LABEL) & ~mask)
            for mask in (is_continuation[:-1], is_continuation[1:])
        )

        spans: list[list[Span]] = [[] for _ in range(len(texts))]
        text_indices = (
            np.searchsorted(
                tokens.text_starts, tokens.starts[first_tokens], side="right"
            )
            - 1
        )
        byte_cursors = tokens.text_starts.copy()
        for text_index, kind_id, start, end in zip(
            text_indices,
            kind_ids[first_tokens],
            tokens.starts[first_tokens],
            tokens.ends[last_tokens],
        ):
            if value := tokens.content[start:end].rstrip(TRAILING_PUNCTUATION.encode()):
                text_spans = spans[text_index]
                char_start = (text_spans[-1].end if text_spans else 0) + len(
                    tokens.content[byte_cursors[text_index] : start].decode()
                )
                text_spans.append(
                    Span(
                        self.kinds[kind_id],
                        char_start,
                        char_start + len(value.decode()),
                    )
                )
                byte_cursors[text_index] = start + len(value)
        return spans


def train_tagger(
    labelled_df: DataFrame, settings: TaggerTrainingSettings = TaggerTrainingSettings()
) -> Tagger:
    """Train a tagger on short passages with ``text`` and ``spans`` columns.

    Each span has a ``kind``, a ``start`` and an exclusive ``end``, with offsets in code points. A token is labelled
    if it overlaps a span. Rows with null text or null spans are dropped, and the rest are deduplicated. A tagger
    trained on no examples predicts no spans.
    """
    valid_df = labelled_df.select("text", "spans").dropna().distinct()
    rows = valid_df.orderBy(F.xxhash64("text", "spans")).take(settings.max_examples)
    tokens = extract_token_shapes(pa.array([text for text, _ in rows], pa.string()))
    kinds = sorted({span["kind"] for _, spans in rows for span in spans})
    labels = np.full(len(tokens.types), _OUTSIDE_LABEL)
    for (text, spans), text_start in zip(rows, tokens.text_starts):
        for span in spans:
            start, end = (
                text_start + len(text[: span[field]].encode())
                for field in ("start", "end")
            )
            span_labels = labels[
                np.searchsorted(tokens.ends, start, side="right") : np.searchsorted(
                    tokens.starts, end
                )
            ]
            span_labels[:] = 2 * kinds.index(span["kind"]) + 2
            span_labels[:1] -= 1
    feature_names = sorted(
        {name for features in tokens.type_features for name in features}
    )
    feature_ids = {name: index for index, name in enumerate(feature_names)}
    sequences = _build_sequences(tokens, feature_ids)
    crf = train_crf(
        sequences,
        labels,
        2 * len(kinds) + 1,
        settings.reach,
        settings.l2,
        settings.steps,
    )
    return Tagger(kinds, feature_ids, crf)


def _merge_spans(text: str, tagged: list[Span]) -> list[tuple[str, int, int, bool]]:
    pattern_spans = find_pattern_spans(text)
    covered = bytearray(len(text))
    for _, start, end in pattern_spans:
        covered[start:end] = b"\1" * (end - start)
    tagger_spans = [
        (*span, False) for span in tagged if not any(covered[span.start : span.end])
    ]
    return sorted(
        [(*span, True) for span in pattern_spans] + tagger_spans,
        key=lambda span: span[1],
    )


def _redact_spans(text: str, spans: list[tuple[str, int, int, bool]]) -> str:
    parts, cursor = [], 0
    for kind, start, end, _ in spans:
        if start >= cursor:
            parts += [text[cursor:start], f"[{kind.upper()}]"]
        cursor = max(cursor, end)
    return "".join(parts) + text[cursor:]


def _detect_spans(
    texts: pa.Array, tagger: Tagger
) -> list[list[tuple[str, int, int, bool]]]:
    return list(map(_merge_spans, texts.to_pylist(), tagger.tag(texts)))


def find_personal_data(docs: DataFrame, tagger: Tagger) -> DataFrame:
    """Add ``personal_data``, the ordered PII spans (``kind``, ``start``, ``end``, ``by_format``) of the full text.

    Includes every span from ``find_pattern_spans``, plus the tagger spans that overlap none of them.
    Offsets are in code points and ends are exclusive. Null or empty text has no spans. Requires no shuffle.
    """
    return with_text_annotations(
        docs,
        lambda texts: [_detect_spans(texts, tagger)],
        pa.schema({"personal_data": pa.list_(_SPAN_TYPE)}),
    )


def redact_personal_data(docs: DataFrame, tagger: Tagger) -> DataFrame:
    """Replace PII in ``text`` with placeholders like ``[EMAIL]``. Overlapping spans merge; null becomes empty."""

    def redact_batch(texts: pa.Array) -> list:
        return [
            list(map(_redact_spans, texts.to_pylist(), _detect_spans(texts, tagger)))
        ]

    return with_text_annotations(docs, redact_batch, pa.schema({"text": pa.string()}))
