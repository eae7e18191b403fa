"""DuckDB SQL reference implementations of the closed-form models, used in tests."""

from ratehouse.operators.duckdb_sql import CHANGES, PAIR, SERIES_WINDOW

AUTOREGRESSIONS = f"""
    with examples as (
        select *, ln(1 + change) as y, lag(ln(1 + change)) over ({SERIES_WINDOW}) as x from ({CHANGES})
        qualify x is not null),
    lines as (
        select {PAIR}, count(*)::int as n_examples, if(min(x) = max(x), 0, regr_slope(y, x)) as slope,
            avg(y) - slope * avg(x) as height, max(source_date) as last_date,
            arg_max(rate, source_date) as last_rate, arg_max(y, source_date) as last_return
        from examples group by {PAIR} having n_examples >= 30)
    select {PAIR}, n_examples, slope, round(height, 12) as intercept, last_date,
        last_rate * exp(height + slope * last_return) as forecast_rate
    from lines"""
