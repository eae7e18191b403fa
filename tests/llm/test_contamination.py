"""Tests for the positional index and benchmark overlap detection against brute-force references."""

import random

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from ratehouse.llm.contamination import (
    OverlapRule,
    benchmark_overlap,
    drop_contaminated,
)
from ratehouse.llm.duckdb_sql import BENCHMARK_OVERLAP
from ratehouse.llm.postings import PositionalIndex, build_index, find_phrases
from ratehouse.llm.queries import benchmark_contamination
from ratehouse.llm.words import tokenize, tokenize_column
from tests.compare import assert_matches_sql
from tests.llm.texts import (
    EDGE_CASE_ROWS,
    documents,
    generate_text,
    add_conflicting_columns,
)
from tests.rows import make_df, values


def items(rows):
    return make_df("item_id bigint, text string", rows)


def find_nearest_match_end(
    words: list[str], start: int, terms: list[str]
) -> int | None:
    position = start
    for term in terms:
        if term not in words[position:]:
            return None
        position = words.index(term, position) + 1
    return position if words[start] == terms[0] else None


def test_arrow_and_spark_tokenizers_match(spark):
    texts = [text or "" for _, text in EDGE_CASE_ROWS] + ["".join(map(chr, range(300)))]
    words = tokenize(pa.array(texts))
    arrow_tokens = [
        words.values[start:end].to_pylist()
        for start, end in zip(words.bounds, words.bounds[1:])
    ]
    tokens_df = documents(enumerate(texts)).select(
        "doc_id", tokenize_column(F.col("text")).alias("words")
    )
    assert values(tokens_df) == list(enumerate(arrow_tokens))


@pytest.mark.parametrize("slop", [0, 1, 3])
def test_phrase_and_proximity_search_match_brute_force(spark, tmp_path, slop):
    rng = random.Random(slop)
    corpus = [
        rng.choices("abcdef", [16, 8, 4, 2, 1, 1], k=rng.randint(0, 30))
        for _ in range(40)
    ]
    phrases = [
        rng.choices("abcdefg", [4, 4, 2, 2, 1, 1, 1], k=rng.randint(1, 5))
        for _ in range(60)
    ]
    expected = [
        (doc_id, phrase_id, start, end)
        for doc_id, words in enumerate(corpus)
        for phrase_id, terms in enumerate(phrases)
        for start in range(len(words))
        if (end := find_nearest_match_end(words, start, terms))
        and end - start <= len(terms) + slop
    ]
    build_index(
        documents(enumerate(map(" ".join, corpus))),
        str(tmp_path / "index"),
        segment_bytes=100,
    )
    phrases_df = make_df(
        "phrase_id int, terms array<string>",
        enumerate([*phrases, [], None, ["a", None]]),
    )
    assert (
        values(
            find_phrases(
                PositionalIndex.read(spark, str(tmp_path / "index")), phrases_df, slop
            )
        )
        == expected
    )


def test_sample_corpus_matches_reference_sql(spark, sample_dir):
    overlap_df = benchmark_contamination(spark, sample_dir)
    assert_matches_sql(overlap_df, BENCHMARK_OVERLAP, sample_dir)
    assert not overlap_df.filter("contaminated").isEmpty()


def test_overlap_rule_boundary_conditions(spark):
    item_words = [f"w{i}" for i in range(20)]
    rows = [
        (1, " ".join(item_words[:12])),
        (2, "-".join(item_words[3:16]).upper() + " " + generate_text(2, 247)),
        (3, " ".join(item_words[3:16]) + " " + generate_text(3, 248)),
        (4, " ".join([*item_words, "short", "item", *item_words[:14]])),
        (5, " ".join([*item_words[:7], "inserted", *item_words[7:13]])),
    ]
    benchmark_df = items(
        [
            (10, " ".join(item_words)),
            (10, " ".join(item_words)),
            (9, "Short, item!"),
            (7, None),
            (8, "?"),
        ]
    )
    assert values(benchmark_overlap(documents(rows), benchmark_df)) == [
        (1, 12, 0, [], False),
        (2, 260, 13, ["10"], True),
        (3, 261, 13, ["10"], False),
        (4, 36, 36, ["10", "9"], True),
        (5, 14, 0, [], False),
    ]
    assert values(
        benchmark_overlap(documents(rows[4:]), benchmark_df, OverlapRule(slop=1))
    ) == [(5, 14, 14, ["10"], True)]


def test_filters_each_edge_case_row_by_its_own_text(spark):
    conflicting_columns = "segment term begins contaminated n_words"
    contaminated_rows = [(None, "leak"), (-7, "a leak"), (8, "leak"), (8, "leak")]
    docs_df = add_conflicting_columns(
        documents([*EDGE_CASE_ROWS, *contaminated_rows]), conflicting_columns
    )
    cleaned_df = drop_contaminated(
        docs_df,
        add_conflicting_columns(items([(None, "leak")]), "words terms phrase_id"),
    )
    assert cleaned_df.columns == docs_df.columns
    assert values(cleaned_df, "doc_id", "text") == values(documents(EDGE_CASE_ROWS))


def test_handles_empty_corpus_or_benchmark(spark):
    assert benchmark_overlap(documents([]), items([(1, "a")])).isEmpty()
    assert values(benchmark_overlap(documents([(1, "a"), (2, None)]), items([]))) == [
        (1, 1, 0, [], False),
        (2, 0, 0, [], False),
    ]
