"""DuckDB reference queries that define the expected output of each batch job in tests."""

from ratehouse.operators import duckdb_sql as sql
from ratehouse.operators.duckdb_sql import PAIR, QUOTE_CURRENCIES, RATE_KEY, RUN_DATE

_STAGED = "from stg_exchange_rate"
_LATEST_EXACT_RECORDS = sql.latest_fetched(sql.exact_records())
_ID_WATERMARK = "(select coalesce(max(id), 0) from mirror_response)"
_DATE_WATERMARK = (
    "(select coalesce(max(source_date), date '2024-01-01') from stg_exchange_rate)"
)
_MIRRORED_PAYLOAD = (
    "case when json_valid(payload) then payload else to_json(payload)::varchar end"
)


def _fact_after_loading(staging_query: str) -> str:
    loadable = f"select {sql.date_key('source_date')} as date_key, * from ({staging_query}) where {sql.IS_LOADABLE}"
    return sql.upserted("from fact_exchange_rate", loadable, f"date_key, {PAIR}")


def _requested_rates(start_date: str) -> str:
    return f"""
        select distinct record_id, published_at, {RATE_KEY}, rate from provider_rates
        where provider = 'central_ref' and base_currency = 'USD' and target_currency in {QUOTE_CURRENCIES}
            and source_date between {start_date} and {RUN_DATE}"""


def _synced_batches(watermark: str) -> str:
    return f"""
        select id, fetched_at, source, {_MIRRORED_PAYLOAD} as payload, {sql.array_length("payload")} as n_elements
        from api_response where id > {watermark}"""


SEEDED_CURRENCIES = """
    select *, false as inserted from dim_currency
    union all
    select *, true
    from (values ('USD', 'US Dollar'), ('THB', 'Thai Baht'), ('JPY', 'Japanese Yen'), ('EUR', 'Euro'),
        ('GBP', 'British Pound Sterling'), ('SGD', 'Singapore Dollar')) seed(code, name)
    where code not in (select currency_code from dim_currency)"""

OBJECT_COUNTS = f"""
    select 'api_response' as object_name, count(*) as row_count from api_response
    union all select 'stg_exchange_rate', count(*) from stg_exchange_rate
    union all select 'fact_exchange_rate', count(*) from fact_exchange_rate
    union all select 'dim_currency', count(*) from ({SEEDED_CURRENCIES})
    union all select 'dim_date', count(*) from ({sql.CALENDAR})
    union all select 'rate_metrics', count(*) from ({sql.DATED_FACTS})"""

LANDED_FILES = f"""
    select (select coalesce(max(id), 0) from api_response) + row_number() over (order by received_at, file_name) as id,
        file_name, received_at as fetched_at, source, body as payload, {sql.array_length("body")} as n_elements
    from (select distinct * from response_inbox) where n_elements > 0"""

REQUESTED_RATES = _requested_rates(_DATE_WATERMARK)

WATERMARKS = f"""
    select {_DATE_WATERMARK}::varchar as date_watermark,
        greatest({RUN_DATE} - {_DATE_WATERMARK} + 1, 0)::int as window_days, {_ID_WATERMARK} as id_watermark,
        (select count(*) from api_response where id > {_ID_WATERMARK}) as pending_batches"""

CATCHUP_WINDOWS = f"""
    select {PAIR}, coalesce(newest, date '2024-01-01') as from_date, newest is null as is_new,
        max(source_date) as last_date, count(distinct source_date)::int as n_days,
        (count(distinct source_date) filter (source_date < {_DATE_WATERMARK}))::int as n_days_left_behind
    from ({sql.COMPLETE_PUBLICATIONS})
    left join (select {PAIR}, max(source_date) as newest from stg_exchange_rate group by all) using ({PAIR})
    where source_date between coalesce(newest + 1, date '2024-01-01') and {RUN_DATE}
    group by {PAIR}, newest"""

TYPED_RECORDS = sql.exact_records()

REJECTS = f"""
    select id, -1 as pos, source, 'not_array' as reason, payload as content
    from api_response where {sql.array_length("payload")} is null
    union all
    select id, pos, source,
        case when coalesce(json_type(element), 'NULL') != 'OBJECT' then 'not_object'
            when rate_text is null then 'no_rate' when number is null then 'bad_rate'
            when exact is null then 'rate_overflow' when source_date is null then 'bad_date'
            when base_text is null or quote_text is null or not codes_are_text then 'bad_code' end as reason,
        coalesce(element::varchar, 'null')
    from ({sql.payload_elements()}) where reason is not null"""

UPSERTED_STAGING = sql.upserted(_STAGED, _LATEST_EXACT_RECORDS)

FLOAT_STAGING = (
    f"select {RATE_KEY}, rate from ({sql.latest_fetched(sql.float_records())})"
)

INCREMENTAL_STAGING = f"select {RATE_KEY}, rate, fetched_at, id as response_id from ({_LATEST_EXACT_RECORDS})"

UPSERTED_FACT = _fact_after_loading(_STAGED)

BROKEN_FOREIGN_KEYS = f"""
    select {RATE_KEY}, rate, 'date_key' as reference_name, strftime(source_date, '%Y%m%d') as missing_value
    from stg_exchange_rate where year(source_date) not between 2020 and 2030
    union all select {RATE_KEY}, rate, 'base_currency', base_currency
    from stg_exchange_rate where base_currency not in (select currency_code from dim_currency)
    union all select {RATE_KEY}, rate, 'target_currency', target_currency
    from stg_exchange_rate where target_currency not in (select currency_code from dim_currency)"""

STAR_METRICS = sql.exact_metrics(sql.DATED_FACTS)

REPLAYED_METRICS = sql.exact_metrics(
    f"from ({_LATEST_EXACT_RECORDS}) where {sql.IS_LOADABLE}"
)

SYNCED_MIRROR = f"""
    select *, {sql.array_length("payload")} as n_elements from mirror_response union all {_synced_batches(_ID_WATERMARK)}"""

FIRST_MIRROR = _synced_batches("0")

EXPORTED_LINES = f"""
    select id, row_number() over (order by id) as line_no,
        replace(strftime(make_timestamp(epoch_us(fetched_at)), '%Y-%m-%dT%H:%M:%S.%f+00:00'), '.000000', '')
            as fetched_at_text,
        source, n_elements,
        json_object('id', id, 'fetched_at', fetched_at_text, 'source', source, 'payload', payload::json)::varchar
            as line_text
    from ({_synced_batches(_ID_WATERMARK)})"""

IMPORTED_LINES = rf"""
    with lines as (
        select file_name, try_cast(line_text as json) as line from export_lines where regexp_matches(line_text, '\S')),
    typed as (
        select *, try_cast(line ->> '$.id' as bigint) as id,
            case when regexp_full_match(line ->> '$.fetched_at',
                    '\d{{4}}-\d\d-\d\dT([01]\d|2[0-3]):[0-5]\d:[0-5]\d(\.\d{{1,6}})?(Z|[+-]\d\d:\d\d)')
                then try_cast(line ->> '$.fetched_at' as timestamptz) end as fetched_at,
            line ->> '$.source' as source, nullif(json_extract(line, '$.payload')::varchar, 'null') as payload
        from lines),
    judged as (
        select *, coalesce(json_type(line) = 'OBJECT'
            and list_has_all(['id', 'fetched_at', 'source', 'payload'], json_keys(line))
            and ((line ->> '$.id') is null or (json_type(line, '$.id') like '%BIGINT' and id is not null))
            and ((line ->> '$.fetched_at') is null or fetched_at is not null)
            and (source is null or json_type(line, '$.source') = 'VARCHAR'), false) as is_good
        from typed)
    select file_name, id, fetched_at, source, payload, {sql.array_length("payload")} as n_elements
    from judged qualify bool_and(is_good) over (partition by file_name)"""

MIRROR_DRIFT = f"""
    with copies as (select id, count(*) as mirror_rows from mirror_response group by id),
    findings as (
        select id, case when id > {_ID_WATERMARK} then 'pending' else 'lost' end as finding
        from api_response anti join copies using (id)
        union select id, 'foreign' from copies anti join api_response using (id)
        union select id, 'repeated' from copies where mirror_rows > 1
        union select id, 'altered' from api_response a join mirror_response m using (id)
        where a.fetched_at is distinct from m.fetched_at or a.source is distinct from m.source
            or coalesce(try(json_normalize(a.payload))::varchar, a.payload)
                is distinct from coalesce(try(json_normalize(m.payload))::varchar, m.payload))
    select id, finding, coalesce(mirror_rows, 0) as mirror_rows from findings left join copies using (id)"""

REPAIRED_MIRROR = f"select id, fetched_at, source, payload from api_response where id <= {_ID_WATERMARK}"

FAILING_RECORDS = f"""
    select distinct record_id, check_name, provider, {RATE_KEY}, rate
    from (
        select *, unnest([
            if(source_date is null, 'date_not_null', null), if(base_currency is null, 'base_not_null', null),
            if(target_currency is null, 'target_not_null', null), if(rate is null, 'rate_not_null', null),
            if(rate <= 0, 'rate_range', null), if(source_date > {RUN_DATE}, 'date_not_future', null)]) as check_name
        from provider_rates)
    where check_name is not null"""

UNACCEPTED_CODES = f"""
    select 'base_currency' as column_name, base_currency as bad_value, count(*) as n_rows
    from provider_rates where base_currency != 'USD' group by all
    union all select 'target_currency', target_currency, count(*)
    from provider_rates where target_currency not in {QUOTE_CURRENCIES} group by all"""

DUPLICATE_RATE_KEYS = f"""
    select {RATE_KEY}, count(*) as n_rows, count(distinct record_id) as n_records, count(distinct rate) as n_rates
    from provider_rates group by all having n_rows > 1"""

WIDE_TABLE = sql.float_metrics(FLOAT_STAGING)

MIRRORED_WIDE_TABLE = sql.float_metrics(
    sql.latest_fetched(sql.float_records(f"({SYNCED_MIRROR})"))
)

GATED_WIDE_TABLE = sql.float_metrics(
    f"""from ({sql.latest_fetched(sql.COMPLETE_FLOAT_RECORDS)})
        where rate > 0 and target_currency in {QUOTE_CURRENCIES} and source_date <= {RUN_DATE}"""
)

TEST_RESULTS = f"""
    with counts as (
        select count(*) filter (rate <= 0) as staging_rate_range,
            count(*) filter (target_currency not in {QUOTE_CURRENCIES}) as staging_target_values,
            count(*) filter (source_date > {RUN_DATE}) as staging_date_not_future,
            count(*) filter (base_currency != 'USD') as mart_base_values,
            count(*) - count(distinct ({RATE_KEY})) as mart_unique_grain,
            count(*) - count(source_date) as mart_date_not_null,
            count(*) - count(base_currency) as mart_base_not_null,
            count(*) - count(target_currency) as mart_target_not_null,
            count(*) - count(rate) as mart_rate_not_null
        from ({FLOAT_STAGING}))
    select *, failures = 0 as passed from (unpivot counts on columns(*) into name check_name value failures)"""

UPSERTED_WIDE_TABLE = f"""
    select *, true as refreshed from ({sql.exact_metrics(_STAGED)})
    union all select *, false from ({STAR_METRICS}) anti join stg_exchange_rate using ({RATE_KEY})"""

_RECENT_CHANGES = sql.latest_published(
    f"from ({sql.COMPLETE_PUBLICATIONS}) where {sql.utc_day('published_at')} >= date '2024-02-16'"
)
REFRESHED_WIDE_TABLE = sql.exact_metrics(sql.upserted(_STAGED, _RECENT_CHANGES))

_LOG_AFTER_LANDING = f"(from api_response union all select id, fetched_at, source, payload from ({LANDED_FILES}))"
_STAGING_AFTER_RUN = sql.upserted(
    _STAGED, sql.latest_fetched(sql.exact_records(_LOG_AFTER_LANDING))
)
FACT_AFTER_DAILY_RUN = (
    f"select * exclude (outcome) from ({_fact_after_loading(_STAGING_AFTER_RUN)})"
)

_BACKFILL = sql.latest_published(
    _requested_rates("date '2024-01-01'") + " and rate is not null"
)
FACT_AFTER_BACKFILL = (
    f"select {sql.date_key('source_date')} as date_key, {PAIR}, rate from ({_BACKFILL})"
)

_STAGING_AFTER_REQUEST = sql.upserted(
    _STAGED, sql.latest_published(f"{REQUESTED_RATES} and rate is not null")
)
FACT_AFTER_RESTARTS = (
    f"select * exclude (outcome) from ({_fact_after_loading(_STAGING_AFTER_REQUEST)})"
)

STRICT_LOAD_OUTCOMES = f"""
    with loads(load_name, n_offenders, rows_before, rows_if_committed) as (
        select 'staging', (select count(*) from ({REJECTS}) where reason not in ('not_object', 'no_rate')),
            (select count(*) from stg_exchange_rate), (select count(*) from ({UPSERTED_STAGING}))
        union all
        select unnest(['fact', 'fact_retry']),
            unnest([(select count(*) from stg_exchange_rate where not {sql.IS_LOADABLE}), 0]),
            (select count(*) from fact_exchange_rate), (select count(*) from ({UPSERTED_FACT})))
    select load_name, n_offenders, n_offenders = 0 as committed, rows_before,
        if(n_offenders = 0, rows_if_committed, rows_before) as rows_after
    from loads"""

EXACT_FLOAT_MISMATCHES = f"""
    select {RATE_KEY}, e.rate as exact_rate, f.rate as float_rate,
        case when f.rate is null then 'exact_only' when e.rate is null then 'float_only'
            when abs(e.rate::double - f.rate) < 0.0000006 then 'rounding' else 'different' end as finding
    from ({_LATEST_EXACT_RECORDS}) e full join ({sql.latest_fetched(sql.COMPLETE_FLOAT_RECORDS)}) f using ({RATE_KEY})
    where e.rate::double is distinct from f.rate"""

FACT_DRIFT = f"""
    select {PAIR}, count(*) filter (s.rate = f.rate) as n_equal, count(*) filter (s.rate != f.rate) as n_different,
        count(*) filter (f.rate is null) as n_staging_only, count(*) filter (s.rate is null) as n_fact_only,
        max(abs(s.rate - f.rate))::decimal(13,6) as max_difference,
        min(date_key) filter (s.rate is distinct from f.rate) as first_drift_key
    from (select *, {sql.date_key("source_date")} as date_key from stg_exchange_rate) s
    full join fact_exchange_rate f using (date_key, {PAIR})
    group by all"""

_LATEST_PUBLICATIONS = sql.latest_published(f"""
    from ({sql.COMPLETE_PUBLICATIONS}) where provider = 'central_ref' and source_date < {_DATE_WATERMARK}
        and length(base_currency) = 3 and length(target_currency) = 3""")
BACKFILLED_RATES = f"""
    select {RATE_KEY}, if(staged.rate is null, 'missed', 'revised') as finding, staged.rate as old_rate, latest.rate,
        if({sql.IS_LOADABLE}, latest.rate, fact.rate) as fact_rate
    from (select *, {sql.date_key("source_date")} as date_key from ({_LATEST_PUBLICATIONS})) latest
    left join stg_exchange_rate staged using ({RATE_KEY})
    left join fact_exchange_rate fact using (date_key, {PAIR})
    where latest.rate is distinct from staged.rate"""

STORED_TABLE_RESULTS = f"""
    with stored as (
        select *, lag(rate) over ({sql.SERIES_WINDOW}) as prev_rate,
            count(*) over (partition by {RATE_KEY}) as n_of_pair,
            count(*) over (partition by source_date, target_currency) as n_of_target
        from stg_exchange_rate where rate > 0 and target_currency in {QUOTE_CURRENCIES} and source_date <= {RUN_DATE}),
    counts as (
        select count(*) as n_rows,
            count(*) - count(source_date) as "declared date_not_null",
            count(*) - count(base_currency) as "declared base_not_null",
            count(*) - count(target_currency) as "declared target_not_null",
            count(*) - count(rate) as "declared rate_not_null",
            count(*) filter (base_currency != 'USD') as "declared base_values",
            count(*) filter (n_of_pair > 1) as "declared unique_grain",
            count(*) - count(prev_rate) as "custom prev_rate_not_null",
            count(*) filter (target_currency not in ('EUR', 'GBP')) as "custom target_values",
            count(*) filter (rate not between 0.01 and 100) as "custom rate_range",
            count(*) filter (source_date > date '2024-01-31') as "custom date_cutoff",
            count(*) filter (n_of_target > 1) as "custom unique_grain"
        from stored)
    select split_part(test, ' ', 1) as suite, split_part(test, ' ', 2) as check_name, n_rows, failures,
        failures = 0 as passed
    from (unpivot counts on columns(* exclude (n_rows)) into name test value failures)"""


def _view_summary(view_name: str, phases: str, query: str) -> str:
    return f"""
        select '{view_name}' as view_name, unnest({phases}) as moment, {PAIR}, count(*) as n_rows,
            max(source_date) as last_date, avg(rate) as mean_rate
        from ({query}) group by {PAIR}"""


VIEWS_OVER_TIME = " union all ".join(
    [
        _view_summary("staging", "['before', 'aborted']", FLOAT_STAGING),
        _view_summary(
            "staging",
            "['committed']",
            sql.latest_fetched(sql.float_records(_LOG_AFTER_LANDING)),
        ),
        _view_summary("metrics", "['before', 'aborted']", sql.DATED_FACTS),
        _view_summary(
            "metrics",
            "['committed']",
            f"from ({UPSERTED_FACT}) join ({sql.CALENDAR}) using (date_key)",
        ),
    ]
)

GUARDED_WATERMARK = f"""
    select coalesce(max(source_date), date '2024-01-01') as plain_watermark,
        coalesce(max(source_date) filter (source_date <= last_day), date '2024-01-01') as guarded_watermark,
        count(*) filter (source_date > last_day) as n_future, ({RUN_DATE} - guarded_watermark + 1)::int as window_days
    from (
        select source_date, {RUN_DATE} as last_day from stg_exchange_rate
        union all select source_date, least({sql.utc_day("fetched_at")}, {RUN_DATE}) from ({TYPED_RECORDS}))"""

SEEDED_CALENDAR = f"""
    select *, false as inserted from stored_calendar
    union all
    select date_key, source_date, year(source_date)::int, quarter(source_date)::int, month(source_date)::int,
        monthname(source_date), week(source_date)::int, isodow(source_date)::int, dayname(source_date), true
    from ({sql.CALENDAR}) anti join stored_calendar using (date_key)"""
