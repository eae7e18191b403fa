"""Table tests: commits are atomic, and keyed writes rewrite only the affected segments."""

from datetime import date

import pytest

from ratehouse import Warehouse
from ratehouse.errors import ConcurrentWrite, LoadAborted
from ratehouse.operators.merge import insert_missing, upsert
from ratehouse.plans.drills import stopping_at
from ratehouse.schemas import MIRROR, RAW, STAGING
from ratehouse.sources.inputs import read_input, read_input_if_exists
from tests.awkward_tables import LOADED_AT, make_timestamp, write_tables
from tests.rows import make_batches_df, day, make_rates_df, values


def test_unwritten_table_reads_as_empty(warehouse):
    assert not warehouse[STAGING].exists()
    assert warehouse[STAGING].read().columns == STAGING.schema.names
    assert warehouse[STAGING].read().isEmpty()


def test_upsert_reports_outcomes_and_sets_loaded_at_on_affected_rows_only(warehouse):
    table = warehouse[STAGING]
    upsert(
        table,
        make_rates_df((day(n), "USD", "THB", 1) for n in (1, 2, 3, 40)),
        make_timestamp(50),
    )
    january_segment, february_segment = table.snapshot().segments
    report = upsert(
        table,
        make_rates_df(
            (day(n), "USD", "THB", rate) for n, rate in ((2, 1), (3, 2), (4, 3))
        ),
        make_timestamp(51),
    )

    assert (report.inserted, report.changed, report.renewed, report.affected) == (
        1,
        1,
        1,
        3,
    )
    first_loaded_at = make_timestamp(50).replace(tzinfo=None)
    second_loaded_at = make_timestamp(51).replace(tzinfo=None)
    assert values(report.outcomes(), "source_date", "rate", "outcome", "loaded_at") == [
        (day(1), 1, "kept", first_loaded_at),
        (day(2), 1, "renewed", second_loaded_at),
        (day(3), 2, "changed", second_loaded_at),
        (day(4), 3, "inserted", second_loaded_at),
        (day(40), 1, "kept", first_loaded_at),
    ]
    assert {january_segment, february_segment} & set(table.snapshot().segments) == {
        february_segment
    }


@pytest.mark.parametrize(
    ("offenders", "rule"),
    [
        ([(day(2), "USD", "THB", 1)] * 2, "unique_key"),
        ([(day(2), "USD", None, 1)], "target_currency_not_null"),
    ],
)
def test_constraint_violation_aborts_entire_upsert(warehouse, offenders, rule):
    table = warehouse[STAGING]
    upsert(table, make_rates_df([(day(1), "USD", "THB", 1)]))
    rows_before = values(table.read())

    with pytest.raises(LoadAborted, match=f"2024-01-02.*{rule}"):
        upsert(table, make_rates_df([(day(1), "USD", "THB", 9), *offenders]))
    assert values(table.read()) == rows_before


def test_outlier_dates_share_partitions_and_still_match_on_upsert(warehouse):
    table = warehouse[STAGING]
    dates = [date(year, 6, 1) for year in (1, 1024, 1999, 2024, 2204, 9999)]
    upsert(
        table, make_rates_df((source_date, "USD", "THB", 1) for source_date in dates)
    )
    assert len(table.snapshot().segments) == 3

    assert (
        upsert(
            table,
            make_rates_df([(dates[1], "USD", "THB", 2), (dates[4], "USD", "THB", 2)]),
        ).changed
        == 2
    )
    assert values(table.read(), "source_date", "rate") == list(
        zip(dates, [1, 2, 1, 1, 2, 1])
    )


def test_insert_missing_adds_each_new_key_once(warehouse):
    table = warehouse[MIRROR]
    table.append(
        make_batches_df([(1, 1, "old"), (5, 1, "old"), (5, 1, "old"), (9, 1, None)])
    )
    source_df = make_batches_df(
        [(3, 2, "new"), (3, 2, "new"), (5, 2, "new"), (9, 2, "new")]
    )

    assert [
        insert_missing(table, df) for df in (source_df, source_df, source_df.limit(0))
    ] == [1, 0, 0]
    assert values(table.read(), "id", "payload") == [
        (1, "old"),
        (3, "new"),
        (5, "old"),
        (5, "old"),
        (9, None),
    ]


def test_write_failure_before_commit_preserves_existing_rows(warehouse):
    table = warehouse[RAW]
    table.append(make_batches_df([(1, 1, "[]")]))
    with stopping_at(table.before_commit):
        table.replace(make_batches_df([(2, 2, "[]")]))
    assert values(table.read(), "id") == [(1,)]


def test_concurrent_write_conflict_rejects_later_commit(spark, warehouse):
    concurrent_writer = Warehouse(spark, warehouse.root)
    with pytest.raises(ConcurrentWrite), warehouse[RAW].transaction() as txn:
        txn.write(make_batches_df([(1, 1, "slow")]))
        concurrent_writer[RAW].append(make_batches_df([(1, 1, "fast")]))
    assert values(warehouse[RAW].read(), "payload") == [("fast",)]


def test_new_reader_sees_latest_commit(spark, warehouse):
    for commit_number in range(1, 20):
        with warehouse[RAW].transaction() as txn:
            txn.properties["number"] = commit_number
        assert Warehouse(spark, warehouse.root)[RAW].snapshot().properties == {
            "number": commit_number
        }


def test_reader_keeps_snapshot_when_table_is_replaced(warehouse):
    warehouse[RAW].append(make_batches_df([(1, 1, "[]")]))
    snapshot_df = warehouse[RAW].read()
    warehouse[RAW].replace(make_batches_df([(2, 1, "[]")]))
    assert values(snapshot_df, "id") == [(1,)]


def test_scratch_warehouse_does_not_modify_parquet_inputs(spark, tmp_path):
    data_dir = write_tables(
        tmp_path, stg_exchange_rate=[(day(1), "USD", "THB", 1, LOADED_AT)]
    )
    contents_before = {path: path.read_bytes() for path in tmp_path.rglob("*")}
    assert (
        upsert(
            Warehouse.scratch(spark, data_dir, STAGING)[STAGING],
            make_rates_df([(day(1), "USD", "THB", 2)]),
        ).changed
        == 1
    )
    assert {path: path.read_bytes() for path in tmp_path.rglob("*")} == contents_before


def test_dry_run_accepts_warehouse_as_input(spark, warehouse):
    upsert(
        warehouse[STAGING],
        make_rates_df([(day(1), "USD", "THB", 1), (day(40), "USD", "THB", 1)]),
    )
    scratch_warehouse = Warehouse.scratch(spark, warehouse.root, STAGING)
    upsert(scratch_warehouse[STAGING], make_rates_df([(day(40), "USD", "THB", 2)]))
    assert values(scratch_warehouse[STAGING].read(), "rate") == [(1,), (2,)]
    assert values(read_input(spark, warehouse.root, STAGING), "rate") == [(1,), (1,)]


def test_missing_input_reads_as_empty_but_corrupt_input_raises(spark, tmp_path):
    assert read_input_if_exists(spark, str(tmp_path), MIRROR).isEmpty()
    # Simulate a corrupt Parquet file.
    (tmp_path / "mirror_response.parquet").write_text("not Parquet")
    with pytest.raises(Exception, match="FAILED_READ_FILE"):
        read_input_if_exists(spark, str(tmp_path), MIRROR).collect()
