"""Tests for line chunk deduplication against a sequential Python reference implementation."""

import random
import re
from itertools import accumulate, chain, groupby, pairwise

import pytest
import xxhash
from pyspark.sql import functions as F

from ratehouse.llm import line_chunks
from ratehouse.llm.line_chunks import ChunkingSettings, remove_duplicate_chunks
from ratehouse.llm.queries import deduplicated_lines
from tests.llm.texts import (
    EDGE_CASE_ROWS,
    documents,
    generate_text,
    add_conflicting_columns,
)
from tests.rows import values


def is_paragraph(line: str, chunking: ChunkingSettings) -> bool:
    return len(line.encode().split()) > chunking.paragraph_words


def reference_chunks(text: str, chunking: ChunkingSettings) -> list[list[str]]:
    lines, chunks = text.split("\n"), [[]]
    for i, line in enumerate(lines):
        chunks[-1].append(line)
        rolling_hash = 0
        for lag in range(min(chunking.window, i + 1)):
            line_hash = xxhash.xxh64_intdigest(lines[i - lag].encode(), 42)
            rolling_hash ^= (line_hash << lag | line_hash >> 64 - lag) % (1 << 64)
        signed_hash = rolling_hash - (rolling_hash >> 63 << 64)
        if signed_hash % chunking.mean_lines == 0 or any(
            is_paragraph(candidate, chunking) for candidate in lines[i : i + 2]
        ):
            chunks.append([])
    return [chunk for chunk in chunks if chunk]


def find_overlapping_spans(
    lines: list[str], chunking: ChunkingSettings
) -> set[tuple[int, int]]:
    word_counts = [len(line.encode().split()) for line in lines]
    spans = set()
    for start in (i for i, count in enumerate(word_counts) if count):
        for scan_range in (range(start, len(lines)), range(start, -1, -1)):
            for i, total in zip(
                scan_range, accumulate(word_counts[i] for i in scan_range)
            ):
                if total > chunking.paragraph_words:
                    spans.add((min(start, i), max(start, i) + 1))
                    break
    return spans


def reference_cleaned_docs(
    rows: list[tuple[int, str]], chunking: ChunkingSettings = ChunkingSettings()
) -> list[tuple[int, str]]:
    seen, cleaned = set(), []

    def check_and_mark_seen(chunk: tuple[str, ...]) -> bool:
        already_seen = chunk in seen
        seen.add(chunk)
        return already_seen

    def is_passage(run: list[tuple[str, ...]]) -> bool:
        max_nonblank_lines = max(
            sum(bool(line.strip(" \t\r")) for line in chunk) for chunk in run
        )
        return max_nonblank_lines >= chunking.min_lines or is_paragraph(
            " ".join(chain(*run)), chunking
        )

    def is_heading(chunk: tuple[str, ...]) -> bool:
        return (
            not is_passage([chunk])
            and len(" ".join(chunk).encode().split()) <= chunking.heading_words
        )

    for doc_id, text in sorted(rows):
        lines, duplicate_indices = text.split("\n"), set()
        spans = list(
            pairwise(accumulate(map(len, reference_chunks(text, chunking)), initial=0))
        )
        for start, end in sorted(find_overlapping_spans(lines, chunking).union(spans)):
            if check_and_mark_seen(tuple(lines[start:end])):
                duplicate_indices.update(range(start, end))
        flagged_chunks = [
            (is_duplicate, tuple(lines[i] for i in line_indices))
            for span in spans
            for is_duplicate, line_indices in groupby(
                range(*span), duplicate_indices.__contains__
            )
        ]
        retained_chunks = []
        chunks = [chunk for _, chunk in flagged_chunks]
        for is_duplicate, group in groupby(flagged_chunks, lambda pair: pair[0]):
            run = [chunk for _, chunk in group]
            if not (is_duplicate and is_passage(run)):
                retained_chunks += run
            elif run != chunks and is_heading(run[0]):
                retained_chunks += run[:1]
        cleaned.append((doc_id, "\n".join(chain(*retained_chunks))))
    return cleaned


def generate_overlapping_docs(seed: int) -> list[tuple[int, str]]:
    rng = random.Random(seed)
    passages = [
        "\n".join(generate_text((n, i), rng.choice([0, 3, 8, 60])) for i in range(n))
        for n in range(1, 15)
    ]
    return [
        (doc_id, "\n".join(rng.choices([*passages, generate_text(doc_id, 5)], k=4)))
        for doc_id in range(60)
    ]


@pytest.mark.parametrize(
    "chunking",
    [
        ChunkingSettings(),
        ChunkingSettings(window=3, mean_lines=2, min_lines=3, paragraph_words=7),
    ],
)
def test_overlapping_documents_match_reference(spark, chunking):
    rows = generate_overlapping_docs(1)
    cleaned = values(
        remove_duplicate_chunks(documents(rows), chunking), "doc_id", "text"
    )
    assert cleaned == reference_cleaned_docs(rows, chunking) != rows


def test_sample_corpus_matches_reference(spark, sample_dir, sample_documents):
    rows = [(doc_id, row["text"]) for doc_id, row in sample_documents.items()]
    assert values(
        deduplicated_lines(spark, sample_dir), "doc_id", "text"
    ) == reference_cleaned_docs(rows)


def test_hash_collisions_do_not_remove_distinct_chunks(spark, monkeypatch):
    monkeypatch.setattr(line_chunks, "_digest", lambda content: F.length(content) % 2)
    rows = generate_overlapping_docs(2)
    assert values(
        remove_duplicate_chunks(documents(rows)), "doc_id", "text"
    ) == reference_cleaned_docs(rows)


def test_detects_duplicate_passage_at_any_offset_and_keeps_surrounding_lines(spark):
    passage = [generate_text(i, 6) for i in range(40)]
    unique_lines = {
        doc_id: [generate_text((doc_id, i), 6) for i in range(doc_id + 1)]
        for doc_id in range(8)
    }
    rows = [
        (doc_id, "\n".join([*lines[1:], *passage, lines[0]]))
        for doc_id, lines in unique_lines.items()
    ]
    first_row, *later_rows = values(
        remove_duplicate_chunks(documents(rows)), "doc_id", "text"
    )
    assert first_row == rows[0]
    for doc_id, text in later_rows:
        assert set(unique_lines[doc_id]) <= set(text.split("\n"))
        assert len(set(passage) & set(text.split("\n"))) < 10


def test_removes_short_duplicate_passages_between_unique_lines(spark):
    layouts = [[50 // n + 1] * n for n in range(2, 11)] + [
        [40, 20, 5],
        [3, 3, 45, 3, 3],
        [4, 60, 4],
    ]
    passages = [
        [generate_text((n, i), n_words) for i, n_words in enumerate(layout)]
        for n, layout in enumerate(layouts * 5)
    ]
    rows = [
        (n, "\n".join([f"Before {n}", *lines, f"After {n}"]))
        for n, lines in enumerate(passages * 2)
    ]
    cleaned = values(remove_duplicate_chunks(documents(rows)), "doc_id", "text")
    assert cleaned[: len(passages)] == rows[: len(passages)]
    for (n, text), lines in zip(cleaned[len(passages) :], passages, strict=True):
        assert text in (f"Before {n}\nAfter {n}", f"Before {n}\n{lines[0]}\nAfter {n}")


def test_removes_duplicate_paragraph_but_keeps_heading(spark):
    paragraph = generate_text(1, 51)
    rows = [
        (1, f"Heading\n{paragraph}"),
        (2, f"Heading\n{paragraph}\nMine"),
        (3, paragraph),
    ]
    actual = values(
        remove_duplicate_chunks(documents(rows)),
        "doc_id",
        "text",
        "n_removed_lines",
        "removed_chunks",
    )
    assert actual == [
        (*rows[0], 0, []),
        (2, "Heading\nMine", 1, [(1, 1)]),
        (3, "", 1, [(0, 1)]),
    ]


def test_first_line_over_ten_words_is_not_a_heading(spark):
    first_lines = {n_words: generate_text(n_words, n_words) for n_words in (10, 11, 47)}
    passages = [
        f"{line}\n{generate_text((n_words, 1), 60)}"
        for n_words, line in first_lines.items()
    ]
    rows = [(n, f"{passage}\nMine {n}") for n, passage in enumerate(passages * 2)]
    cleaned = values(remove_duplicate_chunks(documents(rows)), "doc_id", "text")
    assert cleaned == [
        *rows[:3],
        (3, f"{first_lines[10]}\nMine 3"),
        (4, "Mine 4"),
        (5, "Mine 5"),
    ]


def test_empties_duplicate_documents_and_removes_passages_contiguously(spark):
    texts = [
        "\n".join(generate_text((n, i), 6) for i in range(n)) for n in range(9, 30)
    ]
    cleaned = values(
        remove_duplicate_chunks(documents(enumerate(texts * 2))), "doc_id", "text"
    )
    assert cleaned == list(enumerate(texts + [""] * len(texts)))

    cleaned_passage_df = remove_duplicate_chunks(
        documents([(1, texts[-1]), (2, f"Before\n{texts[-1]}\nAfter")])
    )
    [(n_removed, removed_chunks)] = values(
        cleaned_passage_df.where("doc_id = 2"), "n_removed_lines", "removed_chunks"
    )
    assert n_removed == sum(removed_chunks[-1]) - removed_chunks[0][0] > 20


def test_keeps_short_boilerplate_and_blank_lines_between_unique_lines(spark):
    rows = [
        (
            n,
            f"Notes\n\n{generate_text(n, 60)}\n\nRead more\n\n{generate_text(-n, 60)}\n\nThe end\n",
        )
        for n in range(1, 20)
    ]
    rows += [(20, "Read more"), (21, "Read more")]
    assert values(remove_duplicate_chunks(documents(rows)), "doc_id", "text") == rows


def test_short_lines_from_different_documents_are_not_a_duplicate_passage(spark):
    rows = [(n, f"Phrase {n}") for n in range(20)] + [
        (20 + n, f"Phrase {n}\nPhrase {n + 1}") for n in range(19)
    ]
    assert values(remove_duplicate_chunks(documents(rows)), "doc_id", "text") == rows


def test_removes_all_lines_of_large_duplicate_document(spark):
    text = "\n".join(map(str, range(200_000)))
    cleaned_df = remove_duplicate_chunks(documents([(1, text), (2, text)]))
    assert values(cleaned_df, "doc_id", "n_removed_lines") == [(1, 0), (2, 200_000)]


def test_preserves_edge_case_rows_and_extra_columns(spark):
    docs_df = add_conflicting_columns(
        documents(EDGE_CASE_ROWS), "lines chunks document others unique n_lines a.b"
    )
    cleaned_df = remove_duplicate_chunks(docs_df)
    passthrough_columns = [
        "doc_id",
        "text",
        "lines",
        "chunks",
        "document",
        "others",
        "unique",
        "`a.b`",
    ]
    assert values(cleaned_df, *passthrough_columns) == values(
        docs_df, *passthrough_columns
    )
    assert values(cleaned_df.where("doc_id = -1"), "n_lines") == [(1,)]


def test_duplicate_rows_count_as_one_document_and_null_id_sorts_first(spark):
    text_a = generate_text(1, 60)
    text_b = generate_text(2, 60)
    cleaned_df = remove_duplicate_chunks(
        documents([(1, text_a), (1, text_a), (2, text_b), (None, text_b)])
    )
    assert values(cleaned_df, "doc_id", "text") == [
        (None, text_b),
        (1, text_a),
        (1, text_a),
        (2, ""),
    ]


def test_shuffles_text_once_with_extra_columns(
    spark, sample_dir, plan_of, shuffled_joins
):
    cleaned_df = remove_duplicate_chunks(
        spark.read.parquet(f"{sample_dir}/documents.parquet")
    )
    cleaned_df.collect()
    final_plan = plan_of(cleaned_df).split("== Initial Plan ==")[0]
    assert re.search(r"ReusedExchange \[document#\d+, row#", final_plan)
    assert final_plan.count("FileScan") == 2


def test_plan_has_no_python_udfs_and_handles_empty_input(spark, sample_dir, plan_of):
    assert not re.search(
        "Python|Arrow|Pandas|Cartesian", plan_of(deduplicated_lines(spark, sample_dir))
    )
    assert remove_duplicate_chunks(documents([])).isEmpty()
