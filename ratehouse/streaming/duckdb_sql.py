"""DuckDB reference queries for the expected final output of the streaming jobs, used by the tests."""

from ratehouse.operators import duckdb_sql as sql
from ratehouse.operators.duckdb_sql import RATE_KEY

ADDED_MIRROR_ROWS = "select id, fetched_at, source, payload from api_response anti join mirror_response using (id)"

LATEST_RATES = f"select {RATE_KEY}, rate, fetched_at from ({sql.latest_fetched(sql.exact_records())})"

LIVE_METRICS = sql.exact_metrics(sql.latest_published(sql.COMPLETE_PUBLICATIONS))

FAILURE_COUNTS = f"""
    with flagged as (
        select provider, {sql.utc_day("published_at")} as window_date,
            source_date is null or base_currency is null or target_currency is null or rate is null as incomplete,
            coalesce(rate <= 0, false) as bad_rate, coalesce(source_date > window_date, false) as future,
            (base_currency is not null and base_currency not in (select currency_code from dim_currency))
                or (target_currency is not null and target_currency not in (select currency_code from dim_currency))
                as unknown_code
        from (select distinct * from provider_rates))
    select provider, window_date, count(*) as n_records, count(*) filter (incomplete) as n_incomplete,
        count(*) filter (bad_rate) as n_bad_rate, count(*) filter (future) as n_future,
        count(*) filter (unknown_code) as n_unknown_code,
        count(*) filter (not (incomplete or bad_rate or future or unknown_code)) as n_clean
    from flagged group by all"""

CORRECTIONS = f"""
    select record_id, provider, {RATE_KEY}, published_at, rate, lag(record_id) over history as prev_record_id,
        lag(rate) over history as prev_rate
    from ({sql.COMPLETE_PUBLICATIONS})
    window history as (partition by provider, {RATE_KEY} order by published_at, record_id)
    qualify rate != prev_rate"""
