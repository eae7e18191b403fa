"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes ``(spark, docs, sf_dir)``, where ``docs`` is the previous stage's output and ``sf_dir`` contains the
``documents``, ``labels`` and ``benchmark`` tables. Every stage except the last preserves the columns of ``docs``.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ratehouse.frames import spread, written
from ratehouse.llm.contamination import drop_contaminated
from ratehouse.llm.corpus import read_table
from ratehouse.llm.line_chunks import remove_duplicate_chunks
from ratehouse.llm.queries import learn_corpus_lexicon, pack_with_checksums
from ratehouse.llm.simhash import drop_near_duplicates
from ratehouse.llm.toxicity import drop_toxic


def filter_toxicity(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter out toxic documents using a lexicon learned from ``labels``. Null and empty texts are kept."""
    return drop_toxic(spread(docs), learn_corpus_lexicon(spark, sf_dir))


def deduplicate_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove duplicate line chunks and recompute ``n_chars`` for modified texts. Rows that become empty are kept."""
    cleaned = remove_duplicate_chunks(
        docs.select("doc_id", "text", F.struct("*").dropFields("text").alias("row"))
    )
    columns = {name: F.col("row")[name] for name in docs.columns} | {
        "text": F.col("text")
    }
    if "n_chars" in columns:
        columns["n_chars"] = F.when(
            F.col("n_removed_lines") > 0, F.length("text")
        ).otherwise(columns["n_chars"])
    return cleaned.select([column.alias(name) for name, column in columns.items()])


def deduplicate_documents(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the row with the lowest id in each near-duplicate cluster. Texts without words form one cluster."""
    return drop_near_duplicates(docs)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents with at least 5% overlap with ``benchmark``. Texts without words are kept."""
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize and pack all rows, returning each segment with its token ids. Null or empty text yields only EOS."""
    return pack_with_checksums(docs)


PIPELINE_STAGES = [
    ("toxicity", filter_toxicity),
    ("line_dedup", deduplicate_lines),
    ("simhash_near_dedup", deduplicate_documents),
    ("benchmark_decontamination", decontaminate),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, materializing each stage's output as Parquet in the shared directory."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in PIPELINE_STAGES:
        docs = written(stage(spark, docs, sf_dir), name)
    return docs
