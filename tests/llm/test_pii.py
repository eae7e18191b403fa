"""Tests for PII detection and redaction. All names, addresses, numbers and secrets are synthetic."""

import hashlib
import random
import re
from itertools import pairwise, product

import numpy as np
import pyarrow as pa
import pytest

from ratehouse.llm.crf import forward_backward, viterbi
from ratehouse.llm.pii import find_personal_data, redact_personal_data, train_tagger
from ratehouse.llm.pii_examples import (
    LABELLED_SCHEMA,
    generate_labelled_lines,
    create_labelled_df,
)
from ratehouse.llm.pii_patterns import FORMAT_KINDS, find_pattern_spans
from ratehouse.llm.queries import personal_data_spans
from tests.llm.texts import EDGE_CASE_ROWS, documents, add_conflicting_columns
from tests.rows import make_df, values


@pytest.fixture(scope="module")
def tagger(spark):
    return train_tagger(create_labelled_df(spark))


def reference_pii_spans(text: str) -> list[tuple[str, int, int]]:
    def get_reversed_digits(match: str) -> list[int]:
        return [int(character) for character in reversed(match) if character.isdigit()]

    def is_valid_card_number(match: str) -> bool:
        luhn_digits = "".join(
            str(digit * (1 + position % 2))
            for position, digit in enumerate(get_reversed_digits(match))
        )
        return (
            14 <= len(get_reversed_digits(match)) <= 19
            and sum(map(int, luhn_digits)) % 10 == 0
        )

    rules = {
        "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
        "ip": (
            r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
            lambda match: max(map(int, match.split("."))) <= 255,
        ),
        "card": (r"[0-9]([\x20-]?[0-9])+", is_valid_card_number),
        "phone": (
            r"\+[0-9][\x20().0-9-]+[0-9]",
            lambda match: 10 <= len(get_reversed_digits(match)) <= 15,
        ),
    }
    spans = [
        (kind, *match.span())
        for kind, (pattern, is_valid) in rules.items()
        for match in re.finditer(pattern, text)
        if is_valid(match[0])
    ]
    return sorted(spans, key=lambda span: span[1])


def test_viterbi_and_forward_backward_match_brute_force():
    rng = np.random.default_rng(1)
    bounds = np.array([0, 3, 4, 9, 11, 14])
    emissions = rng.normal(size=(14, 3))
    transitions = rng.normal(size=(3, 3))
    best_tags = []
    marginals = np.zeros((14, 3))
    transition_counts = np.zeros((3, 3))
    for start, end in pairwise(bounds):
        paths = np.array(list(product(range(3), repeat=end - start)))
        scores = emissions[np.arange(start, end), paths].sum(axis=1)
        scores += transitions[paths[:, :-1], paths[:, 1:]].sum(axis=1)
        best_tags += paths[scores.argmax()].tolist()
        for path, probability in zip(paths, np.exp(scores) / np.exp(scores).sum()):
            marginals[np.arange(start, end), path] += probability
            np.add.at(transition_counts, (path[:-1], path[1:]), probability)
    assert viterbi(emissions, transitions, bounds).tolist() == best_tags
    for actual, expected in zip(
        forward_backward(emissions, transitions, bounds), (marginals, transition_counts)
    ):
        np.testing.assert_allclose(actual, expected)


def test_pattern_spans_match_reference_regexes():
    rng = random.Random(2)
    parts = [
        *"..@@+- ()é_",
        "a",
        "b.c",
        "0",
        "25",
        "256",
        "007",
        "1.2",
        "+1 ",
        "4111 1111",
        "11111111",
        "5550100",
    ]
    texts = ["".join(rng.choices(parts, k=30)) for _ in range(5000)]
    assert [find_pattern_spans(text) for text in texts] == [
        reference_pii_spans(text) for text in texts
    ]
    assert {span.kind for text in texts for span in find_pattern_spans(text)} == set(
        FORMAT_KINDS
    )


def test_long_character_runs_do_not_cause_excessive_backtracking():
    text = " ".join(["a" * 300_000, "@", "9" * 300_000, "x", "0" * 5000 + ".1.2.3"])
    assert [span.kind for span in find_pattern_spans(text)] == ["ip"]


def test_tagger_meets_accuracy_target_on_unseen_lines(tagger):
    texts, expected_spans = zip(*generate_labelled_lines(seed=99))
    assert (
        np.mean(
            [
                actual == expected
                for actual, expected in zip(tagger.tag(pa.array(texts)), expected_spans)
            ]
        )
        > 0.93
    )


@pytest.mark.parametrize(
    ("text", "redacted"),
    [
        (
            "Grüße 😀 from Dr. Jo Bloggs, call (212) 555-0188.",
            "Grüße 😀 from Dr. [NAME], call [TELEPHONE].",
        ),
        (
            "he paid with 4111 1111 1111 1111 and 4111111111111112 too",
            "he paid with [CARD] and [ACCOUNT] too",
        ),
        (
            'set token = "9f86d081884c7d659a2feaa0c55ad015" first',
            'set token = "[SECRET]" first',
        ),
        ("SSN 000-12-3456\nmail x@10.0.0.1 now", "SSN [IDENTITY]\nmail [EMAIL] now"),
        ("Apache License, Version 2.0. Sold 1,200 units on 2024-01-15 in Paris.",) * 2,
    ],
)
def test_redacts_pattern_and_tagger_spans(spark, tagger, text, redacted):
    assert values(redact_personal_data(documents([(1, text)]), tagger)) == [
        (1, redacted)
    ]


def test_finds_all_pattern_spans_in_sample_corpus_and_no_spans_in_clean_text(
    spark, sample_dir, sample_documents
):
    actual = values(personal_data_spans(spark, sample_dir))
    n_secrets = 0
    assert len(actual) == len(sample_documents)
    for doc_id, *counts, digest, spans in actual:
        text = sample_documents[doc_id]["text"]
        expected = [":".join(map(str, span)) for span in reference_pii_spans(text)]
        assert counts == [
            sum(span.startswith(kind) for span in expected) for kind in FORMAT_KINDS
        ]
        assert digest == hashlib.sha256(",".join(expected).encode()).hexdigest()
        assert [
            span for span in spans.split(",") if span.startswith(FORMAT_KINDS)
        ] == expected
        assert not spans or re.search(r"\d\d|@", text)
        n_secrets += spans.count("secret")
    assert (
        n_secrets
        == sum(
            row["text"].lower().count("token = ") for row in sample_documents.values()
        )
        > 0
    )


@pytest.mark.parametrize(
    "neighbour",
    ["ann@example.com", "4111111111111111", "10.20.30.40", "+1 (555) 555-0100"],
)
def test_detects_secret_adjacent_to_other_pii(tagger, neighbour):
    secret = "0a1b2c3d4e" * 4  # The secret and the adjacent PII values are synthetic.
    texts = [
        f'the token = "{secret}" {neighbour} and',
        f'the {neighbour} token = "{secret}" and',
    ]
    for text, spans in zip(texts, tagger.tag(pa.array(texts))):
        assert [text[start:end] for kind, start, end in spans if kind == "secret"] == [
            secret
        ]


def test_returns_span_list_for_every_edge_case_row(spark, tagger):
    rows = [*EDGE_CASE_ROWS, (1, EDGE_CASE_ROWS[-1][1] + " a@b.cd")]
    tagged_df = find_personal_data(
        add_conflicting_columns(documents(rows), "personal_data spans"), tagger
    )
    assert tagged_df.count() == len(rows)
    end = len(rows[-1][1])
    rows_with_spans = values(
        tagged_df.filter("size(personal_data) > 0"), "doc_id", "personal_data"
    )
    assert rows_with_spans == [(1, [("email", end - 6, end, True)])]
    assert find_personal_data(documents([]), tagger).isEmpty()


def test_tagger_without_training_examples_adds_no_spans(spark):
    untrained_tagger = train_tagger(
        make_df(LABELLED_SCHEMA, [(None, []), ("text", None)])
    )
    assert untrained_tagger.tag(pa.array(["call 212-555-0188", ""])) == [[], []]
