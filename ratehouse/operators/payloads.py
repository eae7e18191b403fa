"""Parse raw JSON payloads into typed rate records.

There are two parsers. The exact parser feeds the star schema: three-character codes, six-decimal rates and no
nulls. The floating-point parser feeds the wide table: unmodified codes, rates as doubles, and missing dates or
codes kept as nulls for the data quality checks to catch. Both return one row per array element with a reject
``reason`` (null for valid rows), so a single scan of the raw log serves both the load and its quarantine.
"""

from collections.abc import Iterator
from contextlib import contextmanager
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ratehouse.frames import (
    with_columns_once,
    with_columns_once_sql,
    cached,
    apply_pipe_steps,
)
from ratehouse.functions.casts import (
    parse_decimal_rate,
    fixed_width_code,
    parse_double_sql,
    parse_iso_date_sql,
)
from ratehouse.functions.json_text import prepare_for_json_parsing
from ratehouse.operators.latest import latest_per_key
from ratehouse.operators.unnest import WHOLE_PAYLOAD_POS, unnest_steps
from ratehouse.schemas import FETCH_ORDER, PAIR, RATE_KEY

REASONS_WITHOUT_RATE = ("not_object", "no_rate")
"""Reject reasons for elements that contain no rate. Even a strict load skips these elements."""

_REJECT_COLUMNS = ("id", "pos", "source", "reason", "content")


class ParsedBatches(NamedTuple):
    """The raw log parsed for loading: its latest rates (see ``get_latest_rates``) and its distinct ``rejects``."""

    winners: DataFrame
    rejects: DataFrame


def _cast_steps(with_content: bool) -> str:
    cast_sql = with_columns_once_sql(
        source_date=parse_iso_date_sql("fields.date"),
        number=parse_double_sql("fields.rate"),
    )
    return f"{unnest_steps(with_content)} {cast_sql}"


def _parse_elements(raw_df: DataFrame, with_content: bool) -> DataFrame:
    return apply_pipe_steps(prepare_for_json_parsing(raw_df), _cast_steps(with_content))


def _exact_rate() -> Column:
    return parse_decimal_rate(F.col("fields.rate"), F.col("number"))


def _reject_reason_sql(nulls_allowed: bool) -> str:
    return f"""case
        when pos = {WHOLE_PAYLOAD_POS} then 'not_array'
        when fields is null then 'not_object'
        when fields.rate is null then 'no_rate'
        when number is null then 'bad_rate'
        when rate is null then 'rate_overflow'
        when source_date is null and not ({nulls_allowed} and fields.date is null) then 'bad_date'
        when odd_code or not {nulls_allowed} and (fields.base is null or fields.quote is null) then 'bad_code' end"""


def _with_reject_reason(
    parsed_df: DataFrame, base: Column, target: Column, nulls_allowed: bool
) -> DataFrame:
    currency_cols = base.alias("base_currency"), target.alias("target_currency")
    reason = F.expr(_reject_reason_sql(nulls_allowed))
    return parsed_df.select(
        "id",
        "pos",
        "fetched_at",
        "source",
        "source_date",
        *currency_cols,
        "rate",
        reason.alias("reason"),
        F.when(reason.isNotNull(), F.col("content")).alias("content"),
    )


def parse_exact_elements(raw_df: DataFrame, with_content: bool = False) -> DataFrame:
    """Parse every raw log element for the star schema. Set ``with_content`` to keep the raw text of rejects."""
    parsed_df = with_columns_once(
        _parse_elements(raw_df, with_content), rate=_exact_rate()
    )
    base = fixed_width_code(F.col("fields.base"))
    target = fixed_width_code(F.col("fields.quote"))
    return _with_reject_reason(parsed_df, base, target, nulls_allowed=False)


def parse_float_elements(
    raw_df: DataFrame, with_content: bool = False, nulls_allowed: bool = True
) -> DataFrame:
    """Parse every raw log element for the wide table."""
    parsed_df = _parse_elements(raw_df, with_content).withColumn(
        "rate", F.col("number")
    )
    return _with_reject_reason(
        parsed_df, F.col("fields.base"), F.col("fields.quote"), nulls_allowed
    )


def get_valid_records(elements: DataFrame) -> DataFrame:
    """Return the elements that have no reject reason."""
    return elements.filter(F.isnull("reason")).drop("reason", "content")


def get_rejects(elements: DataFrame) -> DataFrame:
    """Return the rejected elements and payloads with their reject reason and raw text."""
    return elements.filter(F.isnotnull("reason")).select(*_REJECT_COLUMNS)


def parse_complete_float_records(raw_df: DataFrame) -> DataFrame:
    """Return the valid floating-point records that have a date and both currency codes."""
    return get_valid_records(parse_float_elements(raw_df, nulls_allowed=False))


def parse_exact_and_float_records(raw_df: DataFrame) -> DataFrame:
    """Return the complete records with ``exact_rate`` and ``float_rate`` columns, each null where not applicable.

    If fixed-width normalization changes a record's currency codes, the record produces two rows: one with the
    raw codes and one with the normalized codes.
    """
    parsed_df = _parse_elements(raw_df, with_content=False).withColumn(
        "rate", F.col("number")
    )
    raw_codes = F.col("fields.base"), F.col("fields.quote")
    normalized_codes = [fixed_width_code(code) for code in raw_codes]
    codes_match = (normalized_codes[0] == raw_codes[0]) & (
        normalized_codes[1] == raw_codes[1]
    )

    def build_variant(*values: Column) -> Column:
        return F.struct(
            *[
                value.alias(name)
                for value, name in zip(values, (*PAIR, "exact_rate", "float_rate"))
            ]
        )

    variants = F.array(
        build_variant(*raw_codes, F.when(codes_match, _exact_rate()), F.col("number")),
        build_variant(
            *normalized_codes, F.when(~codes_match, _exact_rate()), F.lit(None)
        ),
    )
    valid_df = parsed_df.filter(
        F.expr(_reject_reason_sql(nulls_allowed=False)).isNull()
    )
    exploded_df = valid_df.select(*FETCH_ORDER, "source_date", F.inline(variants))
    return exploded_df.dropna(how="all", subset=["exact_rate", "float_rate"])


def get_latest_rates(elements: DataFrame) -> DataFrame:
    """Return the latest fetched record per date and pair. Rejects are excluded, so a later null overwrites nothing."""
    return latest_per_key(get_valid_records(elements), RATE_KEY, FETCH_ORDER, ["rate"])


def latest_float_rates_steps() -> str:
    """Return SQL pipe steps that reduce raw batches to date, pair and rate.

    Equivalent to ``parse_float_elements`` followed by ``get_latest_rates``.
    """
    return f"""{_cast_steps(with_content=False)}
        |> extend fields.base as base_currency, fields.quote as target_currency, number as rate
        |> where {_reject_reason_sql(nulls_allowed=True)} is null
        |> aggregate max(struct({", ".join(FETCH_ORDER)}, rate)).rate as rate group by {", ".join(RATE_KEY)}"""


@contextmanager
def sifted(elements: DataFrame) -> Iterator[ParsedBatches]:
    """Yield the latest rates and the rejects from a single scan of the raw log, cached for the ``with`` block.

    Each distinct reject forms its own group during deduplication. Only the deduplicated result is cached, so the
    cache does not grow with the number of times a rate was fetched.
    """
    reject = F.when(F.isnotnull("reason"), F.struct(*_REJECT_COLUMNS))
    deduped_df = latest_per_key(
        elements.withColumn("reject", reject),
        [*RATE_KEY, "reject"],
        FETCH_ORDER,
        ["rate"],
    )
    with cached(deduped_df):
        yield ParsedBatches(
            deduped_df.filter(F.isnull("reject")).drop("reject"),
            deduped_df.filter(F.isnotnull("reject")).select("reject.*"),
        )
