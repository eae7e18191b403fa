"""Explode JSON payloads into their elements, with the four known fields as strings.

``from_json`` parses nearly all payloads, at twice the speed of the variant parser. But it fails on non-object
elements, hides whether a currency code was a string, and parses numbers as doubles. The few payloads for which
any of that could matter are reparsed as variants.

The steps use SQL pipe syntax so that the loads can share them with the staging view, which must be SQL text.
"""

from ratehouse.frames import with_columns_once_sql
from ratehouse.functions.casts import JSON_NUMBER, parse_iso_date_sql
from ratehouse.functions.json_text import json_value_sql

WHOLE_PAYLOAD_POS = -1
"""The ``pos`` of the row that represents a non-array payload."""

_PAYLOAD_SCHEMA = "array<struct<date:string, base:string, quote:string, rate:string>>"
_STRICT_JSON_OPTIONS = "map('allowSingleQuotes', 'false', 'allowNonNumericNumbers', 'false', 'columnNameOfCorruptRecord', 'error')"

# Match, in comma-separated lists, a code that may not have been a string and a rate that may be a rounding tie.
_AMBIGUOUS_CODE_PATTERN = r',(?:[-\d{\["]|true|false)'
_AMBIGUOUS_RATE_PATTERN = r"\.\d{6}5,|5(?:\.0)?E-"
# Match numbers and rates that may exceed double precision.
_LONG_NUMBER_PATTERN = r"[\d.]{16}"
_LONG_RATE_PATTERN = rf'"rate"\s*:\s*(?=-?{_LONG_NUMBER_PATTERN})({JSON_NUMBER})'
# Match a JSON array of rates that are all plain numbers well within range.
_PLAIN_RATES_PATTERN = r'\A\[(?:"-?(?:0|[1-9]\d{0,4}+)(?:\.\d++)?+(?:E-\d)?+",?+)*+\]\z'

# The sentinel verifies that the payload was exactly one JSON value, as in ``json_value``.
_SENTINEL_HASH = "string(xxhash64(payload))"
_FAST_PARSE = f"""from_json(
    concat('{{"values":[', payload, ',[{{"rate":', {_SENTINEL_HASH}, '}}]]}}'),
    'values array<{_PAYLOAD_SCHEMA}>, error string', {_STRICT_JSON_OPTIONS})"""
_FIRST_VALUE = "get(read.values, 0)"
_FAST_PARSE_IF_VALID = f"""if(
    read.error is null
    and get(read.values, 1).rate = array({_SENTINEL_HASH})
    and not concat_ws(',', '', {_FIRST_VALUE}.base, {_FIRST_VALUE}.quote) rlike r'{_AMBIGUOUS_CODE_PATTERN}'
    and not (concat_ws(',', {_FIRST_VALUE}.rate, '') rlike r'{_AMBIGUOUS_RATE_PATTERN}' and payload rlike r'{_LONG_NUMBER_PATTERN}'),
    {_FIRST_VALUE}, null)"""

_FALLBACK_PARSE = json_value_sql(
    f"""regexp_replace(payload, r'{_LONG_RATE_PATTERN}', '"rate":"$1"')""",
    _PAYLOAD_SCHEMA,
)
_NON_STRING_CODES = f"""transform(
    {json_value_sql("payload", "array<struct<base:variant, quote:variant>>")},
    codes -> greatest(
        schema_of_variant(codes.base) not in ('STRING', 'VOID'),
        schema_of_variant(codes.quote) not in ('STRING', 'VOID')))"""

_IS_KNOWN_VALID = f"""
    to_json(quick.rate) rlike r'{_PLAIN_RATES_PATTERN}'
    and size(array_intersect(concat(quick.base, quick.quote), array(string(null)))) = 0
    and forall(array_distinct(quick.date), day -> {parse_iso_date_sql("day")} is not null)"""
_ELEMENT_TEXTS = f"""case
    when quick is null then transform({json_value_sql("payload", "array<variant>")}, element -> to_json(element))
    when {_IS_KNOWN_VALID} then array()
    else from_json(payload, 'array<string>') end"""


def unnest_steps(with_content: bool) -> str:
    """Return the SQL pipe steps that explode raw batches into one row per array element.

    A non-array payload yields a single row at ``WHOLE_PAYLOAD_POS``.

    Columns: the batch's ``id``, ``fetched_at`` and ``source``; ``pos``; ``fields``, a struct of ``date``,
    ``base``, ``quote`` and ``rate`` that is null unless the element is an object; ``odd_code``, whether base or
    quote is neither a string nor null; and ``content``, which holds the text of anything a load might reject if
    ``with_content`` is set. That requires a second parse, which is skipped for payloads known to be fully valid.
    """
    return f"""
        {with_columns_once_sql(read=_FAST_PARSE)}
        |> select id, fetched_at, source, payload, {_FAST_PARSE_IF_VALID} as quick
        {with_columns_once_sql(fields=f"coalesce(quick, {_FALLBACK_PARSE})", odd_codes=f"if(quick is null, {_NON_STRING_CODES}, null)")}
        |> select id, fetched_at, source, fields is not null as is_array,
            coalesce(fields, array()) as fields,
            coalesce(odd_codes, array()) as odd_code,
            if(fields is null, array(payload), {_ELEMENT_TEXTS if with_content else "array()"}) as content
        |> select id, fetched_at, source, is_array, posexplode(arrays_zip(fields, odd_code, content))
        |> select id, if(is_array, pos, {WHOLE_PAYLOAD_POS}) as pos, fetched_at, source, col.fields as fields,
            coalesce(col.odd_code, false) as odd_code, coalesce(col.content, 'null') as content"""
