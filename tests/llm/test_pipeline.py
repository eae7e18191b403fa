"""Corpus pipeline tests on synthetic documents. All texts, including the insults, are made up for the tests."""

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from ratehouse.frames import written
from tests.llm.texts import (
    EDGE_CASE_ROWS,
    documents,
    generate_text,
    add_conflicting_columns,
)
from tests.rows import make_df, values

SHARED = generate_text("shared", 60)
ARTICLE = generate_text("article", 3000)
ITEM = generate_text("item", 30)
SYNTHETIC_DOCS = [
    (1, f"{generate_text(1, 80)}\n{SHARED}"),
    (2, f"{SHARED}\n{generate_text(2, 80)}"),
    (3, f"{generate_text(3, 20)} you stupid 1d10t"),
    (4, ARTICLE),
    (5, f"{ARTICLE} more"),
    (6, f"{generate_text(6, 100)} {ITEM}"),
]


@pytest.fixture(scope="module")
def planted_dir(spark, tmp_path_factory) -> str:
    corpus_dir = tmp_path_factory.mktemp("planted")
    docs = documents([*SYNTHETIC_DOCS, *EDGE_CASE_ROWS]).withColumn(
        "n_chars", F.length("text").cast("long")
    )
    add_conflicting_columns(docs, "row toxicity n_lines count ids").write.parquet(
        f"{corpus_dir}/documents.parquet"
    )
    make_df("doc_id bigint, toxic int", []).write.parquet(
        f"{corpus_dir}/labels.parquet"
    )
    make_df("item_id bigint, text string", [(0, ITEM)]).write.parquet(
        f"{corpus_dir}/benchmark.parquet"
    )
    return str(corpus_dir)


def test_each_stage_removes_expected_documents(spark, planted_dir):
    docs = original_df = spark.read.parquet(f"{planted_dir}/documents.parquet")
    expected_ids = [doc_id for (doc_id,) in values(docs, "doc_id")]
    for (name, stage), removed_ids in zip(
        corpus_pipeline.PIPELINE_STAGES, [[3], [], [5, -7, -2, -1], [6]]
    ):
        docs = written(stage(spark, docs, planted_dir), name)
        for doc_id in removed_ids:
            expected_ids.remove(doc_id)
        assert [doc_id for (doc_id,) in values(docs, "doc_id")] == expected_ids
        assert docs.schema == original_df.schema
    assert values(docs.exceptAll(original_df), "doc_id", "text", "n_chars") == [
        (2, generate_text(2, 80), len(generate_text(2, 80)))
    ]

    packed_df = (
        corpus_pipeline.run(spark, planted_dir)
        .groupBy("doc_id", "doc_tokens")
        .agg(F.sum("length").alias("n"))
    )
    assert [
        doc_id for doc_id, doc_tokens, n in values(packed_df) if doc_tokens == n
    ] == expected_ids


def test_each_stage_handles_empty_corpus(spark, planted_dir):
    empty_df = written(
        spark.read.parquet(f"{planted_dir}/documents.parquet").limit(0), "nothing"
    )
    for _, stage in corpus_pipeline.PIPELINE_STAGES:
        assert stage(spark, empty_df, planted_dir).isEmpty()
