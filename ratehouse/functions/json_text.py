"""Strict JSON parsing and serialization, built on Spark's variant type.

Call ``prepare_for_json_parsing`` on a DataFrame before applying these expressions to it. Functions that parse
JSON take ``text`` as a column name or SQL expression.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ratehouse.frames import spread
from ratehouse.session import set_if_unset

DUPLICATE_KEYS_CONF = "spark.sql.variant.allowDuplicateKeys"

# Characters that some readers treat as line terminators. JSON allows them unescaped, inside strings only.
_UNICODE_LINE_ENDS = "\N{NEXT LINE}\N{LINE SEPARATOR}\N{PARAGRAPH SEPARATOR}"


def allow_duplicate_keys(spark: SparkSession) -> None:
    """Configure Spark to keep the last value of a duplicate object key instead of rejecting the document.

    Spark reads this setting at execution time, so it must remain set. Raises ``RuntimeError`` if the session
    explicitly disables it.
    """
    set_if_unset(spark, {DUPLICATE_KEYS_CONF: "true"})
    if spark.conf.get(DUPLICATE_KEYS_CONF).lower() != "true":
        raise RuntimeError(
            f"payloads may repeat keys; unset {DUPLICATE_KEYS_CONF} or use spark.newSession()"
        )


def prepare_for_json_parsing(df: DataFrame) -> DataFrame:
    """Allow duplicate JSON keys in the DataFrame's session, and repartition a small input across all cores."""
    allow_duplicate_keys(df.sparkSession)
    return spread(df)


def _parse_document_sql(text: str, result_sql: str) -> str:
    """Return SQL that parses the text and evaluates ``result_sql``; null if the text is not exactly one JSON value.

    ``result_sql`` can reference ``document``, the parsed array ``[value, sentinel]``.

    Spark's parser stops after the first value and ignores trailing content. The sentinel, a hash of the text,
    is parsed as the second element only if the text was exactly one value.
    """
    parse_sql = (
        f"try_parse_json(concat('[', {text}, ',', string(xxhash64({text})), ']'))"
    )
    sentinel_matches = f"try_variant_get(document, '$[1]', 'bigint') = xxhash64({text})"
    return f"transform(array({parse_sql}), document -> if({sentinel_matches}, {result_sql}, null))[0]"


def json_value_sql(text: str, data_type: str) -> str:
    """Return the SQL equivalent of ``json_value``."""
    return _parse_document_sql(
        text, f"try_variant_get(document, '$[0]', '{data_type}')"
    )


def json_value(text: str, data_type: str = "variant") -> Column:
    """Parse the JSON text as ``data_type``; null if it is invalid or does not match that type."""
    return F.expr(json_value_sql(text, data_type))


def is_json(text: str) -> Column:
    """Return whether the text is exactly one JSON value."""
    return F.expr(_parse_document_sql(text, "true")).isNotNull()


def array_length(text: str) -> Column:
    """Return the number of elements in a JSON array; null for any other text."""
    return F.when(is_json(text), F.json_array_length(F.expr(text)))


def document_kind(text: str) -> Column:
    """Classify the JSON text as ``array``, ``object``, ``scalar``, ``json_null`` or ``invalid``."""
    first_char = F.regexp_extract(F.expr(text), r"\S", 0)
    return (
        F.when(~is_json(text), "invalid")
        .when(first_char == "[", "array")
        .when(first_char == "{", "object")
        .when(first_char == "n", "json_null")
        .otherwise("scalar")
    )


def json_type(value: Column) -> Column:
    """Return the JSON type of a variant: string, number, boolean, json_null, array or object."""
    type_names = {
        "STRI": "string",
        "BOOL": "boolean",
        "VOID": "json_null",
        "ARRA": "array",
        "OBJE": "object",
    }
    type_by_prefix = F.create_map(
        *[F.lit(text) for entry in type_names.items() for text in entry]
    )
    prefix = F.substring(F.schema_of_variant(value), 1, 4)
    return F.coalesce(F.try_element_at(type_by_prefix, prefix), F.lit("number"))


def canonicalize_json(text: str) -> Column:
    """Normalize JSON to a compact canonical form with sorted keys. Invalid JSON is returned unchanged."""
    return F.coalesce(F.to_json(json_value(text)), F.expr(text))


def json_string(text: Column) -> Column:
    """Encode the text as a JSON string literal. SQL null becomes JSON ``null``."""
    array_json = F.to_json(F.array(text))
    return F.substring(array_json, 2, F.length(array_json) - 2)


def to_embeddable_json(text: str) -> Column:
    """Return valid JSON unchanged and encode other text as a JSON string, so it can be nested in a document."""
    return F.when(is_json(text), F.expr(text)).otherwise(json_string(F.expr(text)))


def to_single_line(document: Column) -> Column:
    """Convert a JSON document to a single line. Only line breaks change, so numbers keep their full precision."""
    for line_break in "\r\n":
        document = F.replace(document, F.lit(line_break), F.lit(" "))
    for line_break in _UNICODE_LINE_ENDS:
        document = F.replace(
            document, F.lit(line_break), F.lit(f"\\u{ord(line_break):04x}")
        )
    return document
