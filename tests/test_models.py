"""Tests for ML model invariants and holdout performance. The rates built here are synthetic."""

import random
from decimal import Decimal

import pytest

from ratehouse.models.anomalies import quote_anomaly_scores, score_publications
from ratehouse.models.clusters import pair_behaviour_clusters, with_cluster
from ratehouse.models.volatility import (
    HOLDOUT_START_DATE,
    MoveModel,
    evaluate,
    build_examples,
    volatility_forecast,
)
from ratehouse.operators import duckdb_sql as sql
from ratehouse.schemas import PAIR, RATE_KEY, STAGING
from ratehouse.settings import DEFAULT_SETTINGS
from ratehouse.sources.inputs import read_input
from tests.awkward_tables import LOADED_AT, make_timestamp, write_tables
from tests.compare import assert_matches_sql
from tests.rows import (
    assert_same_rows,
    day,
    make_df,
    make_publications_df,
    make_rates_df,
    values,
)

RATE_CHANGES_SQL = f"""
    select *, least(abs(change) * 100, 5) as move, row_number() over ({sql.SERIES_WINDOW}) as n_earlier
    from ({sql.CHANGES}) where change is not null"""


def test_clusters_are_compact_and_numbered_by_ascending_mean(spark, data_dir):
    clustered_df = pair_behaviour_clusters(spark, data_dir)
    expected_sql = f"""
        select {sql.PAIR}, avg(move) as mean_move, stddev_samp(move) as sd_move
        from ({RATE_CHANGES_SQL}) group by all having count(*) >= 20"""
    assert_matches_sql(clustered_df.drop("cluster_no"), expected_sql, data_dir)

    clustered_pdf = clustered_df.drop(*PAIR).toPandas()
    points = clustered_pdf[["mean_move", "sd_move"]].to_numpy()
    labels = clustered_pdf["cluster_no"].to_numpy() - 1
    centroids = clustered_pdf.groupby("cluster_no").mean().to_numpy()
    assert sorted(set(labels)) == list(range(min(4, len(set(map(tuple, points))))))
    if len(points):
        squared_distances = ((points[:, None] - centroids) ** 2).sum(axis=2)
        assert list(centroids[:, 0]) == sorted(centroids[:, 0])
        assert list(squared_distances.argmin(axis=1)) == list(labels)
        assert (
            squared_distances.min(axis=1).sum()
            <= ((points - points.mean(axis=0)) ** 2).sum() / 2
        )


def test_assigns_one_cluster_per_distinct_point_when_fewer_than_k(spark):
    points_df = make_df(
        "mean_move double, sd_move double", [(2.0, 1.0), (0.0, 0.0), (2.0, 1.0)]
    )
    assert values(with_cluster(points_df, 4), "mean_move", "cluster_no") == [
        (0, 1),
        (2, 2),
        (2, 2),
    ]


def test_clustering_is_independent_of_row_order(spark):
    rng = random.Random(9)
    points = [(rng.random(), rng.random()) for _ in range(40)]
    forward_df, reversed_df = (
        with_cluster(make_df("mean_move double, sd_move double", rows), 4)
        for rows in (points, points[::-1])
    )
    assert_same_rows(forward_df, reversed_df)


def test_every_holdout_example_has_forecast_in_range(spark, data_dir):
    forecasts_df = volatility_forecast(spark, data_dir)
    expected_sql = f"""
        select {sql.RATE_KEY}, move as actual_move from ({RATE_CHANGES_SQL})
        where n_earlier >= 20 and source_date >= date '{HOLDOUT_START_DATE}'"""
    assert_matches_sql(forecasts_df.drop("predicted_move"), expected_sql, data_dir)
    assert all(0 <= move <= 5 for (move,) in values(forecasts_df, "predicted_move"))


def test_saved_model_outperforms_training_mean_baseline_on_holdout(
    spark, sample_dir, tmp_path
):
    forecasts_pdf = volatility_forecast(
        spark, sample_dir, model_folder=str(tmp_path)
    ).toPandas()
    actual = forecasts_pdf["actual_move"]
    predicted = forecasts_pdf["predicted_move"]
    assert actual.rank().corr(predicted.rank()) >= 0.25

    examples_df = build_examples(read_input(spark, sample_dir, STAGING))
    is_holdout = examples_df["source_date"] >= HOLDOUT_START_DATE
    mae = evaluate(
        MoveModel.load(spark, str(tmp_path)),
        examples_df.where(~is_holdout),
        examples_df.where(is_holdout),
    )
    assert mae.model == pytest.approx((actual - predicted).abs().mean())
    assert mae.model < mae.baseline


def test_forecast_has_no_same_day_leakage(spark, tmp_path_factory):
    rng = random.Random(10)
    history = [
        (day(n), "USD", "THB", Decimal(rng.randint(990, 1010)), LOADED_AT)
        for n in range(-40, 40)
    ]

    def run_forecast(last_rate: int) -> list[tuple]:
        staging_rows = [
            *history,
            (day(40), "USD", "THB", Decimal(last_rate), LOADED_AT),
        ]
        data_dir = write_tables(
            tmp_path_factory.mktemp("history"), stg_exchange_rate=staging_rows
        )
        return values(volatility_forecast(spark, data_dir), *RATE_KEY, "predicted_move")

    assert run_forecast(1000) == run_forecast(2000)


def test_every_record_is_scored_once(spark, data_dir):
    scored_df = quote_anomaly_scores(spark, data_dir)
    assert_matches_sql(
        scored_df.select("record_id"),
        "select distinct record_id from provider_rates",
        data_dir,
    )
    for score, needs_review in values(scored_df, "anomaly_score", "needs_review"):
        assert 0 <= score <= 1
        assert needs_review == (score >= 0.5)


def test_flags_injected_anomalies_but_not_constant_markup(spark):
    rng = random.Random(11)
    markups = {"a": 1, "b": 1, "c": 1, "d": 1, "kiosk": 1.05}
    quotes = [
        (provider, day(n), "USD", "THB", round(35 * markup * rng.gauss(1, 0.001), 6))
        for n in range(1, 41)
        for provider, markup in markups.items()
    ]
    injected_anomalies = {
        ("a", day(7), "USD", "THB", 350): "far_from_peers",
        ("b", day(9), "USD", "THB", 36.75): "far_from_peers",
        ("c", day(9), "USD", "JPY", 14.8): "far_from_history",
        ("c", day(9), "USD", "THB", -35): "rate_range",
        ("c", None, "USD", "THB", 35): "date_not_null",
        ("a", day(3), "usd", "JPY", 14800): "no_baseline",
    }
    records = [*injected_anomalies, *quotes]
    staging_df = make_rates_df((day(n), "USD", "JPY", 148) for n in range(1, 9))
    scored_df = score_publications(
        make_publications_df(
            (n, make_timestamp(41), *row) for n, row in enumerate(records)
        ),
        staging_df,
        DEFAULT_SETTINGS,
    )
    assert values(scored_df.where("needs_review"), "record_id", "reason") == list(
        enumerate(injected_anomalies.values())
    )


@pytest.mark.parametrize(
    ("honest", "reason"), [("b", "far_from_history"), ("bc", "far_from_peers")]
)
def test_duplicate_outliers_from_one_provider_do_not_skew_peer_baseline(
    spark, honest, reason
):
    quotes = [("a", 1480)] * 3 + [(provider, 148) for provider in honest]
    records = [
        (make_timestamp(day_num), provider, day(day_num), "USD", "JPY", rate)
        for day_num in range(9, 13)
        for provider, rate in quotes
    ]
    staging_df = make_rates_df((day(n), "USD", "JPY", 148) for n in range(1, 9))
    scored_df = score_publications(
        make_publications_df((n, *row) for n, row in enumerate(records)),
        staging_df,
        DEFAULT_SETTINGS,
    )
    assert set(values(scored_df, "provider", "reason")) == {
        ("a", reason),
        *((provider, None) for provider in honest),
    }
