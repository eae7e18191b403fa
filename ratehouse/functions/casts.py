"""Strict casts from strings. Each returns null for malformed input that Spark's cast would coerce or raise on."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from ratehouse.functions.decimals import RATE_TYPE

CODE_WIDTH = 3

JSON_NUMBER = r"-?(?:0|[1-9]\d*)(?:\.\d+)?(?:[eE][+-]?\d+)?"
_DATE_PATTERN = r"(?!0000)\d{4}-\d\d-\d\d"
_HOUR_MINUTE_PATTERN = r"(?:[01]\d|2[0-3]):[0-5]\d"
_TIMESTAMP_PATTERN = rf"\A({_DATE_PATTERN}T{_HOUR_MINUTE_PATTERN}:[0-5]\d(?:\.\d{{1,6}})?)(Z|[+-]{_HOUR_MINUTE_PATTERN})\z"


def parse_iso_date_sql(text: str) -> str:
    """Return SQL that parses a ``YYYY-MM-DD`` date; null if invalid."""
    return rf"if({text} rlike r'\A{_DATE_PATTERN}\z', try_cast({text} as date), null)"


def parse_iso_timestamp(text: Column) -> Column:
    """Parse ``YYYY-MM-DDTHH:MM:SS[.ffffff]`` followed by ``Z``, ``+HH:MM`` or ``-HH:MM``; null if invalid."""
    local_timestamp = F.concat(
        F.regexp_extract(text, _TIMESTAMP_PATTERN, 1), F.lit("Z")
    ).try_cast("timestamp")
    utc_offset = F.replace(
        F.regexp_extract(text, _TIMESTAMP_PATTERN, 2), F.lit("Z"), F.lit("+00:00")
    )
    return F.when(
        text.rlike(_TIMESTAMP_PATTERN),
        local_timestamp - utc_offset.try_cast("interval hour to minute"),
    )


def parse_double_sql(text: str) -> str:
    """Return SQL that parses exactly one JSON number as a double; null on invalid input or overflow."""
    cast_sql = f"try_cast({text} as double)"
    return rf"if({text} rlike r'\A{JSON_NUMBER}\z' and abs({cast_sql}) < double('inf'), {cast_sql}, null)"


def parse_decimal_rate(text: Column, double_value: Column) -> Column:
    """Parse the text as a decimal rounded to six places; null if the rounded magnitude is a million or more.

    ``double_value`` is the same text parsed by ``parse_double_sql``. It is used to handle extreme exponents
    before the decimal cast expands them into digits.
    """
    magnitude = F.abs(double_value)
    return F.when(magnitude < 1e-7, F.lit(0).cast(RATE_TYPE)).when(
        magnitude < 1e6, text.try_cast(RATE_TYPE)
    )


def fixed_width_code(code: Column) -> Column:
    """Truncate or right-pad the code with spaces to three characters."""
    return F.rpad(code, CODE_WIDTH, " ")
