"""SQL fragments for the DuckDB reference queries that tests compare results against.

They favour simplicity over scalability and assume the default settings.
"""

RATE_KEY = "source_date, base_currency, target_currency"
PAIR = "base_currency, target_currency"
QUOTE_CURRENCIES = "('THB', 'JPY', 'EUR', 'GBP', 'SGD')"
RUN_DATE = "date '2024-03-01'"
SERIES_WINDOW = f"partition by {PAIR} order by source_date"


def utc_day(timestamp: str) -> str:
    """Return SQL for the UTC date of a timestamp."""
    return f"make_timestamp(epoch_us({timestamp}))::date"


def date_key(date_expr: str) -> str:
    """Return SQL that converts a date to a yyyymmdd integer."""
    return f"strftime({date_expr}, '%Y%m%d')::int"


def micros(rate: str) -> str:
    """Return SQL that scales a decimal to an integer number of millionths."""
    return f"(({rate})::decimal(30,6) * 1000000)::hugeint"


def _rounded_quotient(dividend: str, divisor: str) -> str:
    return f"(sign({dividend}) * sign({divisor}) * ((2 * abs({dividend}) + abs({divisor})) // (2 * abs({divisor}))))"


def exact_percent(numerator: str, denominator: str) -> str:
    """Return SQL for a percentage to four decimal places, avoiding DuckDB's floating-point division of decimals."""
    quotient = _rounded_quotient(
        f"{micros(numerator)} * 1000000", f"nullif({micros(denominator)}, 0)"
    )
    return f"({quotient}::decimal(30,0) * 0.0001)::decimal(20,4)"


def exact_mean(total: str, count: str) -> str:
    """Return SQL for ``total / count`` rounded to six decimal places."""
    return f"({_rounded_quotient(micros(total), count)}::decimal(30,0) * 0.000001)::decimal(12,6)"


def array_length(json_expr: str) -> str:
    """Return SQL for the length of a JSON array, or null if the value is not an array."""
    return f"case when json_type(try_cast({json_expr} as json)) = 'ARRAY' then json_array_length({json_expr})::int end"


def payload_elements(raw_table: str = "api_response") -> str:
    """Return a query that unnests the raw log's array payloads and parses each element's fields."""
    return rf"""
        with arrays as (from {raw_table} where {array_length("payload")} is not null),
        listed as (
            select id, fetched_at, source, unnest(json_extract(payload, '$[*]')) as element,
                unnest(range(json_array_length(payload)::bigint))::int as pos
            from arrays),
        fields as (
            select *, element ->> '$.date' as date_text, element ->> '$.base' as base_text,
                element ->> '$.quote' as quote_text, element ->> '$.rate' as rate_text
            from listed)
        select *,
            case when regexp_full_match(date_text, '\d{{4}}-\d\d-\d\d') and date_text >= '0001'
                then try_cast(date_text as date) end as source_date,
            case when regexp_full_match(rate_text, '-?(0|[1-9]\d*)(\.\d+)?([eE][+-]?\d+)?')
                and isfinite(try_cast(rate_text as double)) then try_cast(rate_text as double) end as number,
            case when abs(number) < 999999.9999995 then try_cast(rate_text as decimal(12,6)) end as exact,
            (base_text is null or json_type(element, '$.base') = 'VARCHAR')
                and (quote_text is null or json_type(element, '$.quote') = 'VARCHAR') as codes_are_text
        from fields"""


def exact_records(raw_table: str = "api_response") -> str:
    """Return a query for the exact (decimal) staging records."""
    return f"""
        select id, pos, fetched_at, source_date, rpad(base_text, 3, ' ') as base_currency,
            rpad(quote_text, 3, ' ') as target_currency, exact as rate
        from ({payload_elements(raw_table)})
        where codes_are_text and columns(['source_date', 'base_text', 'quote_text', 'exact']) is not null"""


def float_records(raw_table: str = "api_response") -> str:
    """Return a query for the floating-point staging records."""
    return f"""
        select id, pos, fetched_at, source, source_date, base_text as base_currency,
            quote_text as target_currency, number as rate
        from ({payload_elements(raw_table)})
        where number is not null and codes_are_text and (date_text is null or source_date is not null)"""


COMPLETE_FLOAT_RECORDS = (
    f"select * from ({float_records()}) where columns(*) is not null"
)

COMPLETE_PUBLICATIONS = (
    "select distinct * from provider_rates where columns(*) is not null"
)

POSITIVE_RATES = f"select {RATE_KEY}, rate from stg_exchange_rate where rate > 0"

CHANGES = f"""
    select *, lag(rate) over ({SERIES_WINDOW}) as prev_rate,
        {micros("rate - prev_rate")}::double / {micros("prev_rate")}::double as change
    from ({POSITIVE_RATES})"""

CALENDAR = f"""
    select day::date as source_date, {date_key("day")} as date_key
    from generate_series(date '2020-01-01', date '2030-12-31', interval 1 day) days(day)"""

DATED_FACTS = f"select {RATE_KEY}, rate from fact_exchange_rate join ({CALENDAR}) using (date_key)"

IS_LOADABLE = """(year(source_date) between 2020 and 2030
    and base_currency in (select currency_code from dim_currency)
    and target_currency in (select currency_code from dim_currency))"""


def latest_fetched(records_sql: str) -> str:
    """Return a query for the latest fetched record per date and pair."""
    return f"""select * from ({records_sql})
        qualify row_number() over (
            partition by {RATE_KEY} order by fetched_at desc, id desc, pos desc, rate desc) = 1"""


def latest_published(publications_sql: str, key: str = RATE_KEY) -> str:
    """Return a query for the latest publication per key."""
    return f"""select * from ({publications_sql})
        qualify row_number() over (partition by {key} order by published_at desc, record_id desc) = 1"""


def upserted(existing_sql: str, incoming_sql: str, key: str = RATE_KEY) -> str:
    """Return a query for the keys, rates and outcomes after an upsert."""
    return f"""
        select {key}, coalesce(incoming.rate, stored.rate) as rate,
            case when stored.rate is null then 'inserted' when incoming.rate is null then 'kept'
                when stored.rate = incoming.rate then 'renewed' else 'changed' end as outcome
        from ({existing_sql}) as stored full join ({incoming_sql}) as incoming using ({key})"""


def exact_metrics(
    rates_sql: str, select_cols: str = RATE_KEY, order_by: str = "source_date"
) -> str:
    """Return a query for the five rolling metrics over decimal rates."""
    return f"""
        select {select_cols}, rate, prev_rate, {exact_percent("rate - prev_rate", "prev_rate")} as daily_change_pct,
            {exact_mean("sum_7", "n_7")} as ma_7d, {exact_mean("sum_30", "n_30")} as ma_30d, volatility_30d
        from (
            select *, lag(rate) over series as prev_rate, sum(rate) over last_7 as sum_7,
                count(*) over last_7 as n_7, sum(rate) over last_30 as sum_30, count(*) over last_30 as n_30,
                round(stddev_samp(rate) over last_30, 6) as volatility_30d
            from ({rates_sql})
            window series as (partition by {PAIR} order by {order_by}),
                last_7 as (series rows 6 preceding), last_30 as (series rows 29 preceding))"""


def float_metrics(rates_sql: str) -> str:
    """Return a query for the five rolling metrics over floating-point rates."""
    return f"""
        select {RATE_KEY}, rate, lag(rate) over series as prev_rate,
            round((rate - prev_rate) / nullif(prev_rate, 0) * 100, 4) as daily_change_pct,
            round(avg(rate) over (series rows 6 preceding), 6) as ma_7d,
            round(avg(rate) over (series rows 29 preceding), 6) as ma_30d,
            round(stddev_samp(rate) over (series rows 29 preceding), 6) as volatility_30d
        from ({rates_sql}) window series as ({SERIES_WINDOW} nulls first)"""
