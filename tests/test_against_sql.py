"""Compare every query expressible in SQL with its DuckDB reference on sample, edge-case and empty tables."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from ratehouse.analytics import (
    conversion,
    network,
    periods,
    providers,
    raw_log,
    revisions,
    risk,
    trends,
)
from ratehouse.analytics import duckdb_sql as analytics_sql
from ratehouse.models import autoregression
from ratehouse.models import duckdb_sql as models_sql
from ratehouse.plans import (
    backfill,
    bootstrap,
    daily,
    dimensions,
    drills,
    imports,
    incremental,
    landing,
    mirror,
    quality,
    reconcile,
    request,
    staging,
    star,
    wide,
)
from ratehouse.plans import duckdb_sql as plans_sql
from ratehouse.streaming import loads, monitors
from ratehouse.streaming import duckdb_sql as streaming_sql
from tests.compare import assert_matches_sql

REFERENCE_QUERIES = {
    backfill.missed_rates_backfill: plans_sql.BACKFILLED_RATES,
    bootstrap.warehouse_bootstrap: plans_sql.OBJECT_COUNTS,
    daily.daily_ingest_run: plans_sql.FACT_AFTER_DAILY_RUN,
    daily.first_run_backfill: plans_sql.FACT_AFTER_BACKFILL,
    dimensions.currency_seed: plans_sql.SEEDED_CURRENCIES,
    dimensions.calendar_seed: plans_sql.SEEDED_CALENDAR,
    drills.daily_ingest_restart: plans_sql.FACT_AFTER_RESTARTS,
    drills.raw_mirror_sync_restart: plans_sql.FIRST_MIRROR,
    drills.strict_load_abort: plans_sql.STRICT_LOAD_OUTCOMES,
    drills.views_across_writers: plans_sql.VIEWS_OVER_TIME,
    imports.ndjson_load: plans_sql.IMPORTED_LINES,
    incremental.daily_ingest_incremental: plans_sql.FACT_AFTER_DAILY_RUN,
    landing.raw_land_responses: plans_sql.LANDED_FILES,
    mirror.raw_mirror_sync: plans_sql.SYNCED_MIRROR,
    mirror.ndjson_export: plans_sql.EXPORTED_LINES,
    mirror.raw_mirror_drift: plans_sql.MIRROR_DRIFT,
    mirror.raw_mirror_repair: plans_sql.REPAIRED_MIRROR,
    quality.quality_failing_rows: plans_sql.FAILING_RECORDS,
    quality.check_accepted_values: plans_sql.UNACCEPTED_CODES,
    quality.check_unique_grain: plans_sql.DUPLICATE_RATE_KEYS,
    reconcile.star_wide_reconcile: plans_sql.EXACT_FLOAT_MISMATCHES,
    reconcile.staging_fact_drift: plans_sql.FACT_DRIFT,
    request.request_window_extract: plans_sql.REQUESTED_RATES,
    request.load_watermarks: plans_sql.WATERMARKS,
    request.guarded_date_watermark: plans_sql.GUARDED_WATERMARK,
    request.pair_catchup_plan: plans_sql.CATCHUP_WINDOWS,
    staging.payload_records_typed: plans_sql.TYPED_RECORDS,
    staging.payload_rejects: plans_sql.REJECTS,
    staging.staging_upsert: plans_sql.UPSERTED_STAGING,
    staging.staging_view_float: plans_sql.FLOAT_STAGING,
    staging.staging_incremental_merge: plans_sql.INCREMENTAL_STAGING,
    star.fact_upsert: plans_sql.UPSERTED_FACT,
    star.check_references: plans_sql.BROKEN_FOREIGN_KEYS,
    star.star_metrics_view: plans_sql.STAR_METRICS,
    star.star_replay_from_raw: plans_sql.REPLAYED_METRICS,
    wide.wide_table_build: plans_sql.WIDE_TABLE,
    wide.wide_table_from_mirror: plans_sql.MIRRORED_WIDE_TABLE,
    wide.wide_table_gated_build: plans_sql.GATED_WIDE_TABLE,
    wide.model_test_suite: plans_sql.TEST_RESULTS,
    wide.stored_wide_table_tests: plans_sql.STORED_TABLE_RESULTS,
    wide.wide_table_upsert: plans_sql.UPSERTED_WIDE_TABLE,
    wide.wide_table_incremental_refresh: plans_sql.REFRESHED_WIDE_TABLE,
    loads.stream_mirror_sync: streaming_sql.ADDED_MIRROR_ROWS,
    loads.stream_staging_latest: streaming_sql.LATEST_RATES,
    loads.stream_wide_metrics: streaming_sql.LIVE_METRICS,
    monitors.stream_quality_windows: streaming_sql.FAILURE_COUNTS,
    monitors.stream_rate_corrections: streaming_sql.CORRECTIONS,
    conversion.cross_rates: analytics_sql.CROSS_RATES,
    conversion.amounts_converted_asof: analytics_sql.CONVERTED_AMOUNTS,
    conversion.conversion_routes: analytics_sql.ROUTES,
    network.currency_islands: analytics_sql.CURRENCY_COMPONENTS,
    network.inverse_quote_consistency: analytics_sql.INCONSISTENT_INVERSES,
    network.triangle_consistency: analytics_sql.TRIANGULAR_INCONSISTENCIES,
    periods.star_named_rates: analytics_sql.NAMED_RATES,
    periods.calendar_coverage: analytics_sql.DAILY_COVERAGE,
    periods.monthly_rate_bars: analytics_sql.MONTHLY_BARS,
    periods.calendar_rollup: analytics_sql.PERIOD_STATISTICS,
    periods.weekday_change_profile: analytics_sql.WEEKDAY_CHANGES,
    periods.calendar_filled_rates: analytics_sql.FILLED_RATES,
    providers.long_series_metrics: analytics_sql.PUBLICATION_METRICS,
    providers.provider_consensus: analytics_sql.CONSENSUS,
    raw_log.payload_summary: analytics_sql.BATCH_SUMMARIES,
    raw_log.payload_shape_profile: analytics_sql.PAYLOAD_SCHEMAS,
    raw_log.raw_batch_contribution: analytics_sql.BATCH_CONTRIBUTIONS,
    raw_log.source_arrival_delay: analytics_sql.ARRIVAL_DELAYS,
    revisions.rate_revision_history: analytics_sql.RATE_VERSIONS,
    revisions.rates_as_known_at: analytics_sql.POINT_IN_TIME_RATES,
    risk.pair_max_drawdown: analytics_sql.DRAWDOWNS,
    risk.ewma_rate_volatility: analytics_sql.EWMA_METRICS,
    risk.pair_change_correlation: analytics_sql.CORRELATIONS,
    trends.latest_rate_board: analytics_sql.RATE_BOARD,
    trends.daily_top_movers: analytics_sql.TOP_MOVERS,
    trends.moving_average_crossovers: analytics_sql.CROSSOVERS,
    trends.rate_spike_alerts: analytics_sql.SPIKES,
    trends.stale_rate_runs: analytics_sql.STALE_RUNS,
    trends.series_gaps: analytics_sql.GAPS,
    autoregression.change_autoregression: models_sql.AUTOREGRESSIONS,
}


@pytest.fixture(scope="module")
def comparisons(request, spark):
    """Run the selected comparisons concurrently, since one query on small tables leaves most cores idle."""

    def compare(query, data_dir):
        assert_matches_sql(
            query(spark.newSession(), data_dir), REFERENCE_QUERIES[query], data_dir
        )

    selected_params = [
        item.callspec.params
        for item in request.session.items
        if item.module is request.module
    ]
    cases = [(params["query"], params["tables"]) for params in selected_params]
    with ThreadPoolExecutor(max_workers=6) as pool:
        yield {
            (query, tables): pool.submit(
                compare, query, request.getfixturevalue(f"{tables}_dir")
            )
            for query, tables in cases
        }
        pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("query", REFERENCE_QUERIES, ids=lambda query: query.__name__)
@pytest.mark.parametrize("tables", ["sample", "awkward", "empty"])
def test_query_matches_reference_sql(comparisons, query, tables):
    comparisons[query, tables].result()
