"""Read and write raw rows as newline-delimited JSON: one object per line, with the payload nested, not quoted."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ratehouse.frames import with_columns_once
from ratehouse.functions.casts import parse_iso_timestamp
from ratehouse.functions.dates import format_iso_utc
from ratehouse.functions.json_text import (
    allow_duplicate_keys,
    prepare_for_json_parsing,
    json_string,
    json_type,
    json_value,
    to_embeddable_json,
    to_single_line,
)
from ratehouse.schemas import RAW_COLUMNS

# Match the top-level payload among the other members, all of which are scalars in a valid line.
_SCALAR_MEMBER_PATTERN = (
    r'\s*+"(?:id|fetched_at|source)"\s*+:\s*+(?:"(?:[^"\\]++|\\.)*+"|[\w.+-]++)\s*+'
)
_PAYLOAD_PREFIX_PATTERN = (
    rf'(?s)\A\s*+\{{(?:{_SCALAR_MEMBER_PATTERN},)*+\s*+"payload"\s*+:\s*+'
)
_PAYLOAD_ANYWHERE_PATTERN = (
    rf"{_PAYLOAD_PREFIX_PATTERN}(.*?)(?:,{_SCALAR_MEMBER_PATTERN})*+\}}\s*+\z"
)
# Fast path for the common case where the payload is last: avoids checking for its end at every character.
_PAYLOAD_LAST_PATTERN = rf"{_PAYLOAD_PREFIX_PATTERN}(.*)\}}\s*+\z"


def format_lines(raw_df: DataFrame) -> DataFrame:
    """Serialize each raw row to ``line_text``. Payloads that are not valid JSON are encoded as JSON strings."""
    line = F.concat(
        F.lit('{"id":'),
        F.col("id").cast("string"),
        F.lit(',"fetched_at":'),
        json_string(format_iso_utc("fetched_at")),
        F.lit(',"source":'),
        json_string(F.col("source")),
        F.lit(',"payload":'),
        to_embeddable_json("payload"),
        F.lit("}"),
    )
    allow_duplicate_keys(raw_df.sparkSession)
    return raw_df.select(to_single_line(line).alias("line_text"))


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read all files under ``path`` into ``line_text``, with each file's path as ``file_name``."""
    lines_df = spark.read.text(path, lineSep="\n", recursiveFileLookup=True)
    return lines_df.select(
        F.col("_metadata.file_path").alias("file_name"),
        F.col("value").alias("line_text"),
    )


def parse_lines(lines_df: DataFrame) -> DataFrame:
    """Parse each non-blank ``line_text``, adding the raw columns and an ``is_good`` validity flag.

    A valid line is a single object whose only keys are ``id`` (a 64-bit integer), ``fetched_at`` (ISO 8601 with an
    offset), ``source`` (a string) and ``payload`` (any JSON); each may be missing or null. Spark's JSON reader
    would accept unknown keys, numeric timestamps and trailing text. A null payload becomes the string ``null``.
    """
    line_text = F.col("line_text")
    line_schema = "struct<id:variant, fetched_at:string, source:variant>"
    non_blank_df = prepare_for_json_parsing(lines_df).filter(line_text.rlike(r"(?U)\S"))
    parsed_df = with_columns_once(
        non_blank_df,
        line=json_value("line_text", line_schema),
        keys=F.json_object_keys(line_text),
    )

    line = F.col("line")
    typed_df = with_columns_once(
        parsed_df, fetched_at=parse_iso_timestamp(line["fetched_at"])
    )
    is_valid = (
        line.isNotNull()
        & (F.array_size(F.array_except("keys", F.lit(list(RAW_COLUMNS)))) == 0)
        & (line["id"].isNull() | F.schema_of_variant(line["id"]).isin("BIGINT", "VOID"))
        & (line["fetched_at"].isNull() | F.isnotnull("fetched_at"))
        & (
            line["source"].isNull()
            | json_type(line["source"]).isin("string", "json_null")
        )
    )
    return typed_df.select(
        *lines_df.columns,
        line["id"].try_cast("bigint").alias("id"),
        "fetched_at",
        line["source"].cast("string").alias("source"),
        _extract_payload().alias("payload"),
        is_valid.eqNullSafe(True).alias("is_good"),
    )


def _extract_payload() -> Column:
    """Extract the payload verbatim from any position, re-serializing it only if a key is duplicated or escaped."""

    def extract_match(pattern: str) -> Column:
        return F.get(F.regexp_extract_all("line_text", F.lit(pattern)), 0)

    is_last = F.array_position("keys", "payload") == F.array_size("keys")
    is_unique = (
        F.array_size("keys") - F.array_size(F.array_remove("keys", "payload")) == 1
    )
    verbatim = F.when(is_last, extract_match(_PAYLOAD_LAST_PATTERN)).when(
        is_unique, extract_match(_PAYLOAD_ANYWHERE_PATTERN)
    )
    reserialized = F.to_json(
        json_value("line_text", "struct<payload:variant>")["payload"]
    )
    return F.coalesce(verbatim, reserialized)
