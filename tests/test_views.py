"""View tests: named views reflect commits to their underlying tables from any writer."""

import pyarrow.parquet as pq
import pytest

from ratehouse import Warehouse
from ratehouse.operators import payloads
from ratehouse.operators.merge import upsert
from ratehouse.operators.rolling import with_metrics
from ratehouse.plans.bootstrap import bootstrap
from ratehouse.plans.drills import stopping_at
from ratehouse.plans.staging import STAGING_VIEW, staging_view_float
from ratehouse.plans.star import (
    METRICS_VIEW,
    read_facts_with_dates,
    star_metrics_view,
    with_date_key,
)
from ratehouse.schemas import FACT, RATE_KEY, RAW
from ratehouse.sources.inputs import read_input
from tests.awkward_tables import make_element, make_payload
from tests.rows import assert_same_rows, make_batches_df, day, make_rates_df, values


@pytest.fixture
def other_writer(spark, warehouse) -> Warehouse:
    """Return a bootstrapped warehouse with the same root directory but a separate Spark session."""
    writer = Warehouse(spark.newSession(), warehouse.root)
    bootstrap(writer)
    return writer


def test_staging_view_shows_only_committed_revisions(spark, other_writer):
    def append_revision(batch_id: int) -> None:
        payload = make_payload(make_element(f"{batch_id}.23456789", base='"USDX"'))
        other_writer[RAW].append(make_batches_df([(batch_id, batch_id, payload)]))

    assert staging_view_float(spark, other_writer.root).isEmpty()
    append_revision(1)
    with stopping_at(other_writer[RAW].before_commit):
        append_revision(3)
    assert values(spark.table(STAGING_VIEW)) == [(day(2), "USDX", "THB", 1.23456789)]
    append_revision(2)
    assert values(spark.sql(f"select rate from {STAGING_VIEW}")) == [(2.23456789,)]


def test_metrics_view_excludes_superseded_and_uncommitted_partitions(
    spark, other_writer
):
    def upsert_facts(*facts: tuple[int, int]) -> None:
        upsert(
            other_writer[FACT],
            with_date_key(
                make_rates_df((day(n), "USD", "THB", rate) for n, rate in facts)
            ),
        )

    assert star_metrics_view(spark, other_writer.root).isEmpty()
    upsert_facts((1, 1), (40, 4))
    with stopping_at(other_writer[FACT].before_commit):
        upsert_facts((1, 9), (70, 9))
    assert values(spark.table(METRICS_VIEW), "rate", "prev_rate") == [(1, None), (4, 1)]
    upsert_facts((1, 2), (2, 3))
    assert values(spark.table(METRICS_VIEW), "rate", "prev_rate") == [
        (2, None),
        (3, 2),
        (4, 3),
    ]


def test_view_over_parquet_directory_picks_up_new_files(spark, tmp_path):
    table_dir = tmp_path / "it's a `folder`" / "api_response.parquet"
    table_dir.mkdir(parents=True)
    pq.write_table(
        make_batches_df([(1, 1, make_payload(make_element("1")))]).toArrow(),
        table_dir / "1.parquet",
    )
    staging_view_float(spark, str(table_dir.parent))
    pq.write_table(
        make_batches_df([(2, 2, make_payload(make_element("2")))]).toArrow(),
        table_dir / "2.parquet",
    )
    assert values(spark.table(STAGING_VIEW), "rate") == [(2,)]


def test_views_match_operators_used_by_loads(spark, data_dir):
    latest_rates_df = payloads.get_latest_rates(
        payloads.parse_float_elements(read_input(spark, data_dir, RAW))
    )
    assert_same_rows(latest_rates_df, staging_view_float(spark, data_dir))
    facts_df = read_facts_with_dates(Warehouse.scratch(spark, data_dir, FACT)).select(
        *RATE_KEY, "rate"
    )
    assert_same_rows(with_metrics(facts_df), star_metrics_view(spark, data_dir))
