"""Fixtures for the corpus tests."""

import os
from collections.abc import Callable, Iterator
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame, SparkSession


@pytest.fixture(scope="session")
def sample_documents(sample_dir: str) -> dict[int, dict]:
    return {
        row["doc_id"]: row
        for row in pq.read_table(Path(sample_dir) / "documents.parquet").to_pylist()
    }


@pytest.fixture(scope="session")
def tokenizer_dir() -> Path:
    if "TOKENIZER_DIR" not in os.environ:
        pytest.fail(
            "set TOKENIZER_DIR to the folder that holds the tokenizer files",
            pytrace=False,
        )
    return Path(os.environ["TOKENIZER_DIR"])


@pytest.fixture
def plan_of(capsys: pytest.CaptureFixture) -> Callable[[DataFrame], str]:
    def explain(df: DataFrame) -> str:
        df.explain()
        return capsys.readouterr().out

    return explain


@pytest.fixture
def shuffled_joins(spark: SparkSession) -> Iterator[None]:
    """Disable automatic broadcast joins so that Spark plans joins as it would for a large corpus."""
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    yield
    spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
