"""Tests for table state after batch loads, including interrupted runs. The malformed responses are synthetic."""

import json
from dataclasses import astuple, replace
from datetime import date
from pathlib import Path
from urllib.parse import urlparse

import pytest

from ratehouse.errors import LoadAborted
from ratehouse.operators.merge import upsert
from ratehouse.plans import dimensions
from ratehouse.plans.backfill import backfill
from ratehouse.plans.bootstrap import bootstrap
from ratehouse.plans.daily import file_feed, provider_feed, run_daily, get_start_date
from ratehouse.plans.dimensions import build_calendar, calendar_seed
from ratehouse.plans.drills import (
    FailureNotTriggered,
    inject_daily_run_failures,
    inject_sync_failures,
    stopping_at,
)
from ratehouse.plans.imports import load_files
from ratehouse.plans.incremental import load_new_batches
from ratehouse.plans.landing import land_files, land_records, read_batches
from ratehouse.plans.mirror import (
    export_unsynced,
    load_export,
    repair_mirror,
    sync_mirror,
)
from ratehouse.plans.staging import LAST_ID_PROPERTY, load_staging, stage_new_batches
from ratehouse.plans.star import METRICS_VIEW, load_fact
from ratehouse.plans.wide import QualityGate, build_and_test, build_wide
from ratehouse.schemas import (
    DIM_CURRENCY,
    DIM_DATE,
    EXPORT,
    FACT,
    QUARANTINED_RATES,
    IDS_PER_PARTITION,
    IMPORTED,
    INCREMENTAL_STAGING,
    LANDED_NAMES,
    MIRROR,
    ORPHANED_RATES,
    RAW,
    RAW_COLUMNS,
    REJECTED_BODIES,
    REJECTED_ELEMENTS,
    REJECTED_FILES,
    REJECTED_FLOAT_ELEMENTS,
    STAGING,
    WIDE,
)
from tests.awkward_tables import make_timestamp, make_element, make_payload
from tests.rows import (
    make_batches_df,
    day,
    make_df,
    inbox,
    make_publications_df,
    make_rates_df,
    values,
    read_new_segments,
)


def test_calendar_uses_iso_weeks_with_calendar_years(spark):
    attributes_by_date_key = {
        row[0]: row[2:]
        for row in values(build_calendar(spark, date(2020, 1, 1), date(2030, 12, 31)))
    }
    assert len(attributes_by_date_key) == 4018
    assert attributes_by_date_key[20210101] == (2021, 1, 1, "January", 53, 5, "Friday")
    assert attributes_by_date_key[20230101] == (2023, 1, 1, "January", 52, 7, "Sunday")
    assert attributes_by_date_key[20241230] == (2024, 4, 12, "December", 1, 1, "Monday")


def test_bootstrap_is_idempotent(warehouse):
    tables = [warehouse[spec] for spec in (RAW, STAGING, FACT, DIM_CURRENCY, DIM_DATE)]
    bootstrap(warehouse)
    bootstrap(warehouse)
    assert [table.snapshot().version for table in tables] == [1] * 5


def test_daily_run_quarantines_at_each_step_and_is_safe_to_rerun(spark, warehouse):
    payload = make_payload(
        make_element("34.1"), make_element('"n/a"'), make_element("2", quote='"XXX"')
    )
    files = [
        ("b", 5, payload),
        ("b", 5, payload),
        ("cut", 5, payload[:-1]),
        ("empty", 5, "[]"),
        ("error", 5, "{}"),
    ]
    feed = file_feed(inbox([*files, ("none", 5, None)]))
    bootstrap(warehouse)

    assert astuple(run_daily(warehouse, feed, make_timestamp(6))) == (
        day(1),
        1,
        2,
        1,
        1,
    )
    assert astuple(run_daily(warehouse, feed, make_timestamp(7))) == (
        day(2),
        0,
        2,
        1,
        0,
    )

    assert values(warehouse[RAW].read(), "id", "payload") == [(1, payload)]
    assert values(warehouse[MIRROR].read()) == values(
        warehouse[RAW].read(), *RAW_COLUMNS
    )
    assert values(spark.table(METRICS_VIEW), "source_date", "target_currency") == [
        (day(2), "THB")
    ]
    assert values(warehouse[FACT].read(), "refreshed_at") == [
        (make_timestamp(7).replace(tzinfo=None),)
    ]
    expected_rejects = [
        ("cut", "not_json"),
        ("error", "not_array"),
        ("none", "no_body"),
    ]
    assert (
        values(warehouse[REJECTED_BODIES].read(), "file_name", "reason")
        == expected_rejects
    )
    assert values(warehouse[REJECTED_ELEMENTS].read(), "id", "pos", "reason") == [
        (1, 1, "bad_rate")
    ]
    assert values(warehouse[ORPHANED_RATES].read(), "rate", "failed_checks") == [
        (2, ["target_currency"])
    ]


def test_incremental_load_upserts_only_newer_rates_and_retries_orphans(warehouse):
    old_element = make_element("1", '"2023-06-01"')
    orphan_element = make_element("7", quote='"XXX"')
    bootstrap(warehouse)
    warehouse[RAW].append(
        make_batches_df(
            [(1, 5, make_payload(old_element, make_element("2"), orphan_element))]
        )
    )
    assert load_new_batches(warehouse) == (3, 2)
    june_segment = warehouse[FACT].snapshot().segments[0]

    late_batch = (3, 4, make_payload(make_element("9", '"2023-06-01"')))
    warehouse[RAW].append(
        make_batches_df([(2, 6, make_payload(make_element("3"))), late_batch])
    )
    warehouse[DIM_CURRENCY].append(
        make_df(DIM_CURRENCY.columns, [("XXX", "No currency")])
    )
    with stopping_at(warehouse[FACT].before_commit):
        load_new_batches(warehouse)
    assert load_new_batches(warehouse) == (1, 2)
    assert load_new_batches(warehouse) == (0, 0)

    assert values(warehouse[FACT].read(), "date_key", "rate") == [
        (20230601, 1),
        (20240102, 3),
        (20240102, 7),
    ]
    assert june_segment in warehouse[FACT].snapshot().segments
    assert warehouse[ORPHANED_RATES].read().isEmpty()


def test_future_date_advances_watermark_and_logs_warning(warehouse, caplog):
    upsert(
        warehouse[STAGING],
        make_rates_df(
            (source_date, "USD", "THB", 1) for source_date in (day(2), date(2042, 1, 2))
        ),
    )
    assert get_start_date(warehouse) == date(2042, 1, 2)
    assert "dated after the run date" in caplog.text


def test_watermark_guard_ignores_future_dates(warehouse):
    warehouse.settings = replace(warehouse.settings, guard_watermark=True)
    upsert(
        warehouse[STAGING],
        make_rates_df(
            (source_date, "USD", "THB", 1) for source_date in (day(2), date(2042, 1, 2))
        ),
    )
    warehouse[RAW].append(
        make_batches_df(
            [
                (
                    1,
                    3,
                    make_payload(
                        make_element("1", '"2024-01-03"'),
                        make_element("1", '"2024-01-09"'),
                    ),
                )
            ]
        )
    )
    report = run_daily(
        warehouse,
        provider_feed(
            make_publications_df(
                [(1, make_timestamp(4), "central_ref", day(4), "USD", "THB", 2)]
            )
        ),
    )
    assert (report.date_watermark, report.landed) == (day(3), 1)
    assert warehouse[STAGING].read().count() == 5


def test_missing_calendar_is_fully_seeded(spark, tmp_path):
    assert values(calendar_seed(spark, str(tmp_path)).groupBy("inserted").count()) == [
        (True, 4018)
    ]


def test_interrupted_daily_run_commits_only_completed_steps(warehouse):
    def get_row_counts() -> list[int]:
        return [warehouse[spec].read().count() for spec in (RAW, STAGING, FACT, MIRROR)]

    bootstrap(warehouse)
    feed = provider_feed(
        make_publications_df(
            (n, make_timestamp(n), "central_ref", day(n), "USD", "THB", n)
            for n in (2, 3)
        )
    )
    assert {
        failure_point: get_row_counts()
        for failure_point in inject_daily_run_failures(warehouse, feed)
    } == {
        "after landing": [1, 0, 0, 0],
        "after staging": [2, 2, 0, 0],
        "during the fact write": [3, 2, 0, 0],
    }
    run_daily(warehouse, feed)
    assert values(warehouse[FACT].read(), "date_key", "rate") == [
        (20240102, 2),
        (20240103, 3),
    ]
    assert (
        values(warehouse[MIRROR].read(), "id")
        == values(warehouse[RAW].read(), "id")
        == [(1,), (2,), (3,), (4,)]
    )


def test_failure_injection_raises_if_never_triggered(warehouse):
    with pytest.raises(FailureNotTriggered), stopping_at(
        warehouse[MIRROR].before_commit
    ):
        sync_mirror(warehouse)


def test_landing_returns_new_ids_and_deduplicates_files_across_partitions(warehouse):
    warehouse[RAW].append(make_batches_df([(IDS_PER_PARTITION - 2, 1, "[]")]))
    assert land_files(warehouse, inbox([("b", 5, "[2]"), ("a", 5, "[1]")])) == range(
        IDS_PER_PARTITION - 1, IDS_PER_PARTITION + 1
    )
    next_inbox_df = inbox([("a", 9, "[1]"), ("b", 9, "[2]"), ("c", 9, "[3]")])
    assert [list(land_files(warehouse, next_inbox_df)) for _ in range(2)] == [
        [IDS_PER_PARTITION + 1],
        [],
    ]
    assert values(warehouse[LANDED_NAMES].read()) == [("a",)]


def test_read_batches_filters_by_id_range(warehouse):
    warehouse[RAW].append(make_batches_df([(IDS_PER_PARTITION - 2, 1, "[]")]))
    ids = land_files(warehouse, inbox([("a", 5, "[1]"), ("b", 5, "[2]")]))
    land_files(warehouse, inbox([("c", 6, "[3]")]))
    assert values(read_batches(warehouse, ids), "file_name") == [("a",), ("b",)]


def test_currency_seed_does_not_report_rewritten_rows_as_inserted(
    spark, sample_dir, monkeypatch
):
    expected = values(dimensions.currency_seed(spark, sample_dir))
    original_seed = dimensions.seed_currencies

    def seed_and_rewrite(warehouse):
        original_seed(warehouse)
        warehouse[DIM_CURRENCY].replace(warehouse[DIM_CURRENCY].read())

    monkeypatch.setattr(dimensions, "seed_currencies", seed_and_rewrite)
    assert values(dimensions.currency_seed(spark, sample_dir)) == expected


def test_mirror_repair_rewrites_only_affected_partition(warehouse):
    ids = [1, IDS_PER_PARTITION + 1, IDS_PER_PARTITION + 2, 2 * IDS_PER_PARTITION]
    mirror = warehouse[MIRROR]
    warehouse[RAW].append(make_batches_df((n, 1, "[1]") for n in ids))
    mirror.append(make_batches_df((n, 1, "[2]" if n == ids[1] else "[1]") for n in ids))
    snapshot_before = mirror.snapshot()
    assert repair_mirror(warehouse) == 1
    assert values(read_new_segments(mirror, snapshot_before), "id") == [
        (ids[1],),
        (ids[2],),
    ]
    assert values(mirror.read(), "id", "payload") == [(n, "[1]") for n in ids]


def test_backfill_repairs_only_dates_before_watermark_and_is_idempotent(warehouse):
    bootstrap(warehouse)
    upsert(
        warehouse[STAGING], make_rates_df((day(n), "USD", "THB", 1) for n in (1, 2, 5))
    )
    quotes = [
        (1, "THB", 1),
        (2, "THB", 7),
        (2, "THB", 2),
        (3, "THB", 3),
        (3, "XXX", 4),
        (3, "LONG", 5),
        (5, "THB", 6),
    ]
    publications_df = make_publications_df(
        (n, make_timestamp(9), "central_ref", day(day_num), "USD", *rest)
        for n, (day_num, *rest) in enumerate(quotes)
    )
    assert values(backfill(warehouse, publications_df), "rate", "old_rate") == [
        (2, 1),
        (3, None),
        (4, None),
    ]
    assert values(warehouse[FACT].read(), "date_key", "rate") == [
        (20240102, 2),
        (20240103, 3),
    ]
    assert values(warehouse[ORPHANED_RATES].read(), "rate", "failed_checks") == [
        (4, ["target_currency"])
    ]
    assert backfill(warehouse, publications_df).isEmpty()
    assert warehouse[RAW].read().count() == 1


def test_empty_response_lands_no_batches(warehouse):
    other_provider_df = make_publications_df(
        [(1, make_timestamp(2), "other", day(2), "USD", "THB", 1)]
    )
    assert provider_feed(other_provider_df)(
        warehouse, day(1), make_timestamp(3)
    ) == range(0)
    assert not warehouse[RAW].exists()


def test_land_records_chunks_payloads_in_publication_order(warehouse):
    publications_df = make_publications_df(
        (n, make_timestamp(9 - n), "central_ref", day(1), "USD", "THB", n or None)
        for n in range(5)
    )
    assert land_records(
        warehouse, publications_df, make_timestamp(10), payload_records=2
    ) == range(1, 4)
    landed_payloads = [
        json.loads(text) for _, text in values(warehouse[RAW].read(), "id", "payload")
    ]
    assert [[record["rate"] for record in records] for records in landed_payloads] == [
        [4, 3],
        [2, 1],
        [None],
    ]


def test_strict_loads_report_invalid_row_and_abort_without_writing(warehouse):
    warehouse[RAW].append(
        make_batches_df(
            [(1, 1, make_payload(make_element("1"), make_element("null"), "5"))]
        )
    )
    load_staging(warehouse, strict=True)
    staging_snapshot = warehouse[STAGING].snapshot()

    warehouse[RAW].append(
        make_batches_df(
            [(7, 2, make_payload(make_element("2"), make_element("3", '"2024-02-30"')))]
        )
    )
    with pytest.raises(LoadAborted, match='"id":7,"pos":1.* bad_date'):
        load_staging(warehouse, strict=True)
    with pytest.raises(LoadAborted, match="USD.* base_currency"):
        load_fact(warehouse, strict=True)
    assert warehouse[STAGING].snapshot() == staging_snapshot
    assert not warehouse[FACT].exists()


def test_interrupted_incremental_staging_is_safe_to_retry(warehouse):
    table = warehouse[INCREMENTAL_STAGING]
    raw_df = make_batches_df(
        [
            (1, 9, make_payload(make_element("1"))),
            (2, 5, make_payload(make_element("2"), "null")),
        ]
    )
    stage_new_batches(warehouse, raw_df.filter("id = 1"))
    with stopping_at(table.before_commit):
        stage_new_batches(warehouse, raw_df)
    assert table.snapshot().properties == {LAST_ID_PROPERTY: 1}

    stage_new_batches(warehouse, raw_df)
    final_snapshot = table.snapshot()
    stage_new_batches(warehouse, raw_df)
    assert table.snapshot() == final_snapshot
    assert final_snapshot.properties == {LAST_ID_PROPERTY: 2}
    assert values(table.read(), "rate", "response_id") == [(1, 1)]
    assert values(warehouse[REJECTED_ELEMENTS].read(), "id", "pos") == [(2, 1)]


def test_failed_quality_gate_preserves_previous_wide_table(warehouse):
    warehouse[RAW].append(make_batches_df([(1, 1, make_payload(make_element("1")))]))
    assert build_and_test(warehouse)

    warehouse[RAW].append(
        make_batches_df(
            [
                (
                    2,
                    2,
                    make_payload(
                        make_element("2"),
                        make_element("-1", quote='"XXX"'),
                        make_element("true"),
                    ),
                )
            ]
        )
    )
    with pytest.raises(LoadAborted, match="staging_rate_range"):
        build_wide(warehouse, QualityGate.STOP)
    assert values(warehouse[WIDE].read(), "rate") == [(1,)]
    assert values(warehouse[QUARANTINED_RATES].read(), "failed_checks") == [
        (["staging_rate_range", "staging_target_values"],)
    ]
    assert values(warehouse[REJECTED_FLOAT_ELEMENTS].read(), "id", "pos") == [(2, 2)]


def test_mirror_sync_is_atomic_and_noop_when_up_to_date(warehouse):
    export = warehouse[EXPORT]
    mirror = warehouse[MIRROR]
    warehouse[RAW].append(make_batches_df([(1, 1, "[1]"), (4, 2, "null")]))
    assert {
        failure_point: values(mirror.read(), "id")
        for failure_point in inject_sync_failures(warehouse)
    } == {
        "after the export": [],
        "during the load": [],
        "before the report": [(1,), (4,)],
    }
    synced_snapshots = export.snapshot(), mirror.snapshot()
    assert sync_mirror(warehouse) == 0
    assert (export.snapshot(), mirror.snapshot()) == synced_snapshots


def test_ordered_export_sorts_ids_across_part_files(warehouse, many_tasks):
    ids = [n * 37 % 101 for n in range(1, 101)]
    warehouse[RAW].append(
        make_batches_df((n, 1, '[\r\n"a\N{LINE SEPARATOR}b"]') for n in ids)
    )
    export_unsynced(warehouse, in_id_order=True)

    (segment,) = warehouse[EXPORT].current_segments()
    files = sorted(Path(urlparse(segment.path).path).glob("part-*"))
    records = [
        json.loads(line) for path in files for line in path.read_text().splitlines()
    ]
    assert len(files) > 1
    common_fields = {
        "fetched_at": "2024-01-01T00:00:00+00:00",
        "source": "service",
        "payload": ["a\N{LINE SEPARATOR}b"],
    }
    assert records == [{"id": n, **common_fields} for n in sorted(ids)]


def test_malformed_line_aborts_mirror_load(warehouse):
    warehouse[EXPORT].replace(
        make_df(EXPORT.columns, [('{"id": 1}',), ('{"id": 2, "colour": "red"}',)])
    )
    with pytest.raises(LoadAborted, match="well_formed_line"):
        load_export(warehouse)
    assert not warehouse[MIRROR].exists()


def test_imports_append_and_report_each_rejected_file(warehouse):
    lines_df = make_df(
        "file_name string, line_text string",
        [("a", '{"id": 1}'), ("b", "{}"), ("b", "{"), ("b", "[]")],
    )
    assert load_files(warehouse, lines_df) == (1, 1)
    assert load_files(warehouse, lines_df.filter("file_name = 'a'")) == (1, 0)
    assert values(warehouse[IMPORTED].read(), "file_name", "id") == [("a", 1), ("a", 1)]
    assert values(warehouse[REJECTED_FILES].read()) == [("b", 2)]


def test_import_preserves_raw_payload_text_regardless_of_field_order(warehouse):
    payloads = [
        "[1e400]",
        "1.23456789012345678901e0",
        '{"a":1,"id":2}',
        r'"x\",\"id\":3}"',
    ]
    templates = ['{"payload":%s,"id":1}', '{"id":1,"payload":%s}']
    templates.append(r'{"source":"[{\"payload\":","payload":%s, "id" : -1 }')
    lines = [("file", template % text) for template in templates for text in payloads]
    load_files(warehouse, make_df("file_name string, line_text string", lines))
    assert values(warehouse[IMPORTED].read(), "payload") == sorted(
        zip(payloads * len(templates))
    )
