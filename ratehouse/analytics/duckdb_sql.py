"""DuckDB reference queries that define each report's expected output in tests."""

from ratehouse.operators import duckdb_sql as sql
from ratehouse.operators.duckdb_sql import (
    PAIR,
    QUOTE_CURRENCIES,
    RATE_KEY,
    RUN_DATE,
    SERIES_WINDOW,
)

_AVERAGE_RATE = sql.exact_mean("sum(rate)", "count(*)")

BATCH_SUMMARIES = f"""
    select id, source,
        case coalesce(json_type(try_cast(payload as json)), '') when '' then 'invalid' when 'ARRAY' then 'array'
            when 'OBJECT' then 'object' when 'NULL' then 'json_null' else 'scalar' end as payload_kind,
        {sql.array_length("payload")} as n_elements, coalesce(n, 0)::int as n_dates, first_date, last_date
    from api_response
    left join (
        select id, count(distinct source_date) as n, min(source_date) as first_date, max(source_date) as last_date
        from ({sql.payload_elements()}) group by id) using (id)"""

PAYLOAD_SCHEMAS = f"""
    select source, field.key as field_name,
        case field.type when 'VARCHAR' then 'string' when 'BOOLEAN' then 'boolean' when 'NULL' then 'json_null'
            when 'ARRAY' then 'array' when 'OBJECT' then 'object' else 'number' end as json_type,
        count(*) as n_values, count(distinct e.id) as n_batches, min(fetched_at) as first_seen,
        max(fetched_at) as last_seen
    from (from ({sql.payload_elements()}) where json_type(element) = 'OBJECT') e, json_each(e.element) field
    group by all"""

BATCH_CONTRIBUTIONS = f"""
    with ranked as (
        select id, row_number() over (partition by {RATE_KEY} order by fetched_at, id, pos) as place,
            count(*) over (partition by {RATE_KEY}) as last_place
        from ({sql.COMPLETE_FLOAT_RECORDS}))
    select id, source, fetched_at, count(place) as n_records, count(*) filter (place = 1) as n_first,
        count(*) filter (place = last_place) as n_current, n_records > 0 and n_current = 0 as superseded
    from api_response left join ranked using (id) group by id, source, fetched_at"""

ARRIVAL_DELAYS = f"""
    select source, date_trunc('month', fetch_day)::date as fetch_month, count(*) as n_rates,
        count(*) filter (delay < 0) as n_early, count(*) filter (delay = 0) as n_same_day,
        count(*) filter (delay > 0) as n_late, avg(delay) as mean_delay_days, max(delay)::int as max_delay_days
    from (
        select source, {sql.utc_day("fetched_at")} as fetch_day, fetch_day - source_date as delay
        from ({sql.COMPLETE_FLOAT_RECORDS})
        qualify row_number() over (partition by {RATE_KEY} order by fetched_at, id) = 1)
    group by all"""

RATE_VERSIONS = f"""
    with marked as (
        select *, (rate is distinct from lag(rate) over history)::int as opens
        from ({sql.COMPLETE_FLOAT_RECORDS}) window history as (partition by {RATE_KEY} order by fetched_at, id, pos)),
    numbered as (
        select *, (sum(opens) over (partition by {RATE_KEY} order by fetched_at, id, pos))::int as version_no
        from marked)
    select {RATE_KEY}, version_no, min(rate) as rate, min(id) filter (opens = 1) as response_id,
        min(fetched_at) as valid_from,
        lead(min(fetched_at)) over (partition by {RATE_KEY} order by version_no) as valid_to, count(*) as n_records
    from numbered group by {RATE_KEY}, version_no"""

POINT_IN_TIME_RATES = f"""
    with records as ({sql.COMPLETE_FLOAT_RECORDS}),
    month_ends as (
        select last_day(first_day) as month_end
        from generate_series(date '2020-01-01', date '2024-02-01', interval 1 month) months(first_day)),
    known as (
        select month_end, {PAIR}, source_date, rate as known_rate
        from records join month_ends on greatest(source_date, {sql.utc_day("fetched_at")}) <= month_end
        qualify row_number() over (
            partition by month_end, {PAIR} order by source_date desc, fetched_at desc, id desc, pos desc) = 1)
    select known.*, rate as current_rate from known join ({sql.latest_fetched("from records")}) using ({RATE_KEY})"""

NAMED_RATES = f"""
    select {RATE_KEY}, b.currency_name as base_name, t.currency_name as target_name, rate,
        year(source_date)::int as year_number, quarter(source_date)::int as quarter_number,
        monthname(source_date) as month_name, week(source_date)::int as week_of_year, dayname(source_date) as day_name
    from ({sql.DATED_FACTS})
    left join dim_currency b on b.currency_code = base_currency
    left join dim_currency t on t.currency_code = target_currency"""

MONTHLY_BARS = f"""
    with bars as (
        select {PAIR}, year(source_date)::int as year_number, month(source_date)::int as month_number,
            count(*)::int as n_days, arg_min(rate, source_date) as open_rate, max(rate) as high_rate,
            min(rate) as low_rate, arg_max(rate, source_date) as close_rate, {_AVERAGE_RATE} as avg_rate
        from ({sql.DATED_FACTS}) group by all)
    select bar.*, {sql.exact_percent("bar.close_rate - earlier.close_rate", "earlier.close_rate")} as change_pct
    from bars bar left join bars earlier
        on bar.base_currency = earlier.base_currency and bar.target_currency = earlier.target_currency
        and bar.year_number * 12 + bar.month_number = earlier.year_number * 12 + earlier.month_number + 1"""

PERIOD_STATISTICS = f"""
    select {PAIR}, grain, period_label, count(*)::int as n_days, min(rate) as min_rate, max(rate) as max_rate,
        {_AVERAGE_RATE} as avg_rate
    from (
        select *, unnest(['week', 'quarter', 'year', 'all']) as grain,
            unnest([strftime(source_date, '%G-W%V'), year(source_date) || '-Q' || quarter(source_date),
                year(source_date)::varchar, 'all']) as period_label
        from ({sql.DATED_FACTS}))
    group by all"""

WEEKDAY_CHANGES = f"""
    select target_currency, isodow(source_date)::int as day_of_week, currency_name as target_name,
        dayname(source_date) as day_name, count(*) as n_changes, count(*) filter (daily_change_pct > 0) as n_up,
        count(*) filter (daily_change_pct < 0) as n_down, avg(abs(daily_change_pct)) as mean_abs_change_pct
    from ({sql.exact_metrics(sql.DATED_FACTS)}) left join dim_currency on currency_code = target_currency
    where daily_change_pct is not null group by all"""

FILLED_RATES = f"""
    with rates as (from ({sql.DATED_FACTS}) where rate > 0),
    days as (
        select {PAIR}, unnest(generate_series(min(source_date), max(source_date), interval 1 day))::date as source_date
        from rates group by {PAIR})
    select days.source_date as calendar_date, {PAIR}, rates.source_date, rate,
        (days.source_date - rates.source_date)::int as age_days
    from days asof join rates using ({PAIR}, source_date)"""

RATE_BOARD = f"""
    with rates as (from ({sql.POSITIVE_RATES}) where source_date <= {RUN_DATE}),
    newest as (from rates qualify source_date = max(source_date) over (partition by {PAIR})),
    board as (
        select {PAIR}, n.source_date, n.rate,
            arg_max(r.rate, r.source_date) filter (r.source_date <= n.source_date - 30) as rate_30d_ago,
            min(r.rate) filter (r.source_date > n.source_date - 365) as low_365d,
            max(r.rate) filter (r.source_date > n.source_date - 365) as high_365d
        from newest n join rates r using ({PAIR}) group by all)
    select {PAIR}, source_date, rate, ({RUN_DATE} - source_date)::int as age_days, rate_30d_ago,
        {sql.exact_percent("rate - rate_30d_ago", "rate_30d_ago")} as change_30d_pct, low_365d, high_365d
    from board"""

TOP_MOVERS = f"""
    select source_date,
        (row_number() over (partition by source_date order by abs(daily_change_pct) desc, {PAIR}))::int as rank_no,
        {PAIR}, rate, prev_rate, daily_change_pct
    from ({sql.exact_metrics(sql.POSITIVE_RATES)}) where prev_rate is not null qualify rank_no <= 10"""

CROSSOVERS = f"""
    with settled as (from ({sql.exact_metrics("from stg_exchange_rate")}) qualify row_number() over ({SERIES_WINDOW}) >= 30),
    sides as (select *, if(ma_7d > ma_30d, 'up', 'down') as direction from settled where ma_7d != ma_30d)
    select {RATE_KEY}, rate, ma_7d, ma_30d, direction from sides qualify direction != lag(direction) over ({SERIES_WINDOW})"""

SPIKES = f"""
    select {RATE_KEY}, rate, prior_mean, prior_volatility, distance / nullif(prior_volatility, 0) as z_score
    from (
        select *, avg(rate) over prior as prior_mean, stddev_samp(rate) over prior as prior_volatility,
            (30 * rate - sum(rate) over prior) / 30 as distance
        from stg_exchange_rate window prior as ({SERIES_WINDOW} rows between 30 preceding and 1 preceding)
        qualify count(*) over prior = 30)
    where abs(distance) > 4 * prior_volatility"""

GAPS = f"""
    select {PAIR}, min(day) as first_missing, max(day) as last_missing, count(*)::int as n_missing
    from (select *, lag(source_date) over ({SERIES_WINDOW}) as previous_date from stg_exchange_rate)
    join (select distinct source_date as day from stg_exchange_rate where isodow(source_date) <= 5)
        on day > previous_date and day < source_date
    group by {RATE_KEY}"""

DRAWDOWNS = f"""
    with peaked as (select *, max(rate) over ({SERIES_WINDOW}) as peak from ({sql.POSITIVE_RATES})),
    troughs as (
        select *, {sql.exact_percent("peak - rate", "peak")}::decimal(7,4) as drawdown_pct from peaked
        qualify row_number() over (partition by {PAIR} order by drawdown_pct desc, source_date) = 1)
    select {PAIR}, min(r.source_date) filter (r.rate = t.peak) as peak_date, t.peak as peak_rate,
        t.source_date as trough_date, t.rate as trough_rate, drawdown_pct,
        min(r.source_date) filter (r.source_date > t.source_date and r.rate >= t.peak) as recovery_date
    from troughs t join peaked r using ({PAIR}) group by all"""

EWMA_METRICS = f"""
    with recursive steps as (select *, row_number() over ({SERIES_WINDOW}) as step from ({sql.CHANGES})),
    weighted as (
        select step, {RATE_KEY}, rate, rate::double as ewma_rate, null::double as variance from steps where step = 1
        union all
        select s.step, s.source_date, {PAIR}, s.rate, 0.94 * ewma_rate + 0.06 * s.rate::double,
            coalesce(0.94 * variance + 0.06 * pow(change * 100, 2), pow(change * 100, 2))
        from (select * replace (step + 1 as step) from weighted) join steps s using ({PAIR}, step))
    select {RATE_KEY}, rate, ewma_rate, sqrt(variance) as ewma_volatility_pct from weighted"""

CORRELATIONS = f"""
    with changes as (from ({sql.CHANGES}) where change is not null)
    select p.base_currency, p.target_currency, b.target_currency as benchmark_currency, count(*)::int as n_days,
        case when count(distinct p.change) > 1 and count(distinct b.change) > 1
            then corr(p.change, b.change) end as correlation,
        case when count(distinct b.change) > 1 then regr_slope(p.change, b.change) end as beta
    from changes p join changes b using (source_date)
    where b.base_currency = 'USD' and b.target_currency in {QUOTE_CURRENCIES}
        and (p.base_currency, p.target_currency) != (b.base_currency, b.target_currency)
    group by all having n_days >= 20"""

_VALID_PUBLICATIONS = f"""
    from (select distinct record_id, {PAIR}, published_at, rate from provider_rates) where columns(*) is not null"""

PUBLICATION_METRICS = f"""
    select * rename (daily_change_pct as change_pct, ma_7d as ma_7, ma_30d as ma_30, volatility_30d as volatility_30)
    from ({sql.exact_metrics(_VALID_PUBLICATIONS, f"record_id, {PAIR}, published_at", "published_at, record_id")})"""

_LATEST_PROVIDER_RATES = sql.latest_published(
    f"from ({sql.COMPLETE_PUBLICATIONS}) where rate > 0", f"{RATE_KEY}, provider"
)

CONSENSUS = f"""
    select {RATE_KEY}, len(rates)::int as n_providers, rates[1] as min_rate, rates[-1] as max_rate,
        ((rates[(len(rates) + 1) // 2] + rates[len(rates) // 2 + 1]) * 0.5)::decimal(13,7) as median_rate, chosen_rate
    from (
        select {RATE_KEY}, list(rate order by rate) as rates, max(rate) filter (provider = 'central_ref') as chosen_rate
        from ({_LATEST_PROVIDER_RATES}) group by all)"""

CROSS_RATES = f"""
    with rates as ({sql.POSITIVE_RATES}),
    crossed as (
        select source_date, x.target_currency as base_currency, y.target_currency,
            y.rate::double / x.rate::double as cross_rate
        from rates x join rates y using (source_date)
        where x.base_currency = 'USD' and y.base_currency = 'USD' and y.target_currency in {QUOTE_CURRENCIES}
            and x.target_currency not in ('USD', y.target_currency))
    select crossed.*, rate as direct_rate from crossed left join rates using ({RATE_KEY})"""

CONVERTED_AMOUNTS = f"""
    select event_id, event_date, amount, e.target_currency, source_date, rate, amount * rate::double as converted
    from (
        select event_id, ts::date as event_date, value as amount, unnest(list_value{QUOTE_CURRENCIES}) as target_currency
        from events) e
    asof left join (from ({sql.POSITIVE_RATES}) where base_currency = 'USD') r
        on e.target_currency = r.target_currency and event_date >= source_date"""

ROUTES = f"""
    with recursive newest as (
        from ({sql.POSITIVE_RATES}) where base_currency != target_currency
        qualify source_date = max(source_date) over (partition by {PAIR})),
    legs as (
        from (
            select base_currency as via, target_currency as code, rate::double as leg, source_date, 0 as inverted
            from newest
            union all select target_currency, base_currency, 1 / rate::double, source_date, 1 from newest)
        qualify inverted = min(inverted) over (partition by via, code)),
    routes(currency_code, hops, via_currency, units_per_usd, oldest_date) using key (currency_code) as (
        select 'USD', 0, '', 1::double, null::date
        union all
        select code, min(hops) + 1, min(via), arg_min(leg * units_per_usd, via),
            arg_min(least(oldest_date, source_date), via)
        from routes join legs on via = currency_code
        where code not in (select currency_code from recurring.routes) group by code)
    select * from routes where hops > 0"""

CURRENCY_COMPONENTS = f"""
    with recursive links as (
        select source_date, unnest([base_currency, target_currency]) as code,
            unnest([target_currency, base_currency]) as neighbour
        from ({sql.POSITIVE_RATES})),
    reach as (
        select source_date, code as currency_code, code from links
        union select source_date, currency_code, neighbour from reach join links using (source_date, code))
    select source_date, currency_code, min(code) as island_code, count(*)::int as island_size,
        bool_or(code = 'USD') as has_usd
    from reach group by all"""

TRIANGULAR_INCONSISTENCIES = f"""
    with quotes as (from ({sql.POSITIVE_RATES}) where base_currency != target_currency)
    select d.*, count(*) as n_triangles,
        count(*) filter (abs(a.rate::decimal(24,6) * b.rate - d.rate) > d.rate * 0.01) as n_broken
    from quotes d
    join quotes a on a.source_date = d.source_date and a.base_currency = d.base_currency
    join quotes b on b.source_date = d.source_date and b.base_currency = a.target_currency
        and b.target_currency = d.target_currency
    group by all having n_broken > 0"""

DAILY_COVERAGE = f"""
    select date_key, source_date as full_date, year(source_date)::int as year_number,
        quarter(source_date)::int as quarter_number, month(source_date)::int as month_number,
        monthname(source_date) as month_name, week(source_date)::int as week_of_year,
        isodow(source_date)::int as day_of_week, dayname(source_date) as day_name, count(rate) as n_rates
    from ({sql.CALENDAR}) left join fact_exchange_rate using (date_key) group by all"""

STALE_RUNS = f"""
    select {PAIR}, rate, min(source_date) as first_date, max(source_date) as last_date, count(*)::int as n_days
    from (
        select *,
            row_number() over ({SERIES_WINDOW}) - row_number() over (partition by {PAIR}, rate order by source_date) as run
        from stg_exchange_rate)
    group by {PAIR}, rate, run having n_days >= 5"""

INCONSISTENT_INVERSES = f"""
    select there.*, back.rate as inverse_rate, (there.rate::decimal(24,6) * back.rate)::decimal(25,12) as product
    from ({sql.POSITIVE_RATES}) there join ({sql.POSITIVE_RATES}) back
        on there.source_date = back.source_date and there.base_currency = back.target_currency
        and there.target_currency = back.base_currency
    where there.base_currency < there.target_currency
        and abs(product - 1) > 0.01 + (there.rate + back.rate) * 0.0000005"""
