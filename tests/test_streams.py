"""Streaming tests: late-arriving data, duplicate delivery, and batch retries after a failure."""

import json
import os
import random
from itertools import product
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from ratehouse import Warehouse
from ratehouse.operators import merge
from ratehouse.plans import duckdb_sql as plans_sql
from ratehouse.plans.drills import stopping_at
from ratehouse.schemas import (
    CORRECTIONS,
    INCREMENTAL_STAGING,
    LIVE_WIDE,
    MIRROR,
    QUALITY_COUNTS,
    RAW,
)
from ratehouse.sources.drop_folder import read_drop_folder
from ratehouse.streaming import monitors
from ratehouse.streaming.loads import (
    LANDING,
    MIRRORING,
    STAGING_LATEST,
    WIDE_METRICS,
    stream_land_responses,
)
from ratehouse.streaming.monitors import QUALITY_WINDOWS, RATE_CORRECTIONS
from ratehouse.streaming.runner import StreamJob
from tests.awkward_tables import make_timestamp, make_element, make_payload
from tests.compare import assert_matches_sql
from tests.rows import (
    assert_same_rows,
    make_batches_df,
    day,
    make_publications_df,
    values,
    read_new_segments,
)


def published(*records: tuple[int, int, int]):
    """Build one provider's USD/THB publications from ``(record_id, rate_day, rate)`` tuples, published in ID order."""
    return make_publications_df(
        (
            n,
            make_timestamp(10, microsecond=n),
            "bank",
            day(rate_day),
            "USD",
            "THB",
            rate,
        )
        for n, rate_day, rate in records
    )


def test_streaming_ingestion_matches_batch_load(spark, data_dir):
    log_df = stream_land_responses(spark, data_dir)
    assert_matches_sql(
        log_df.drop("id"),
        f"select * exclude (id) from ({plans_sql.LANDED_FILES})",
        data_dir,
    )
    ids = values(log_df, "id")
    assert ids == [(n + 1,) for n in range(len(ids))]


def test_restart_after_crash_ingests_each_file_once_including_backdated_files(
    spark, warehouse, tmp_path
):
    input_dir = tmp_path / "answers"
    input_dir.mkdir()
    stream_df = read_drop_folder(spark, str(input_dir), "service", streaming=True)
    first_payload = json.dumps([1, 2], indent=2)

    (input_dir / "z.json").write_text(first_payload)
    with pytest.raises(StreamingQueryException), stopping_at(
        warehouse[RAW].after_commit
    ):
        LANDING.drain(warehouse, stream_df)
    (input_dir / "a.json").write_text("[3]")
    os.utime(input_dir / "a.json", (make_timestamp(1).timestamp(),) * 2)
    LANDING.drain(warehouse, stream_df)

    ingested_rows = values(warehouse[RAW].read(), "id", "file_name", "payload")
    assert ingested_rows == [(1, "z.json", first_payload), (2, "a.json", "[3]")]


@pytest.mark.parametrize("layout", ["one file", "many files", "warehouse"])
def test_replay_stops_and_resumes_without_copying_source_files(
    spark, warehouse, tmp_path, layout
):
    source_dir = tmp_path / "source"
    table_path = source_dir / "api_response.parquet"
    rows = [(n, 1, "[]") for n in range(24)]
    (table_path if layout == "many files" else source_dir).mkdir(parents=True)
    if layout == "one file":
        pq.write_table(make_batches_df(rows).toArrow(), table_path)
    for shard in range(4):
        if layout == "many files":
            pq.write_table(
                make_batches_df(rows[shard::4]).toArrow(),
                table_path / f"{shard}.parquet",
            )
        elif layout == "warehouse":
            Warehouse(spark, str(source_dir))[RAW].append(
                make_batches_df(rows[shard::4]).coalesce(1)
            )

    events = []

    class RecordingStreamJob(StreamJob):
        def start(self, *args):
            events.append("start")
            return super().start(*args)

    RecordingStreamJob(
        "recorded", lambda _, batch_df: events.append(values(batch_df, "id"))
    ).replay(warehouse, str(source_dir), RAW)
    delivered_batches = [event for event in events if event != "start"]
    assert events[:3] == ["start", delivered_batches[0], "start"]
    assert len(delivered_batches) >= 3
    assert sorted(row for batch in delivered_batches for row in batch) == [
        (n,) for n in range(24)
    ]
    assert not list(Path(warehouse.root).rglob("*.parquet"))


def test_stream_resumes_after_last_committed_batch(spark, warehouse, tmp_path):
    input_dir = str(tmp_path / "arrived")
    for batch_id in (5, 2):
        make_batches_df([(batch_id, 1, "[]")]).coalesce(1).write.mode("append").parquet(
            input_dir
        )
    stream_df = (
        spark.readStream.schema(RAW.columns)
        .option("maxFilesPerTrigger", 1)
        .parquet(input_dir)
    )
    MIRRORING.step(warehouse, stream_df)
    assert values(warehouse[MIRROR].read(), "id") == [(5,)]
    MIRRORING.drain(warehouse, stream_df)
    assert values(warehouse[MIRROR].read(), "id") == [(2,), (5,)]


@pytest.mark.parametrize(
    ("job", "result", "most_rows"),
    [
        (WIDE_METRICS, LIVE_WIDE, 186),
        (RATE_CORRECTIONS, CORRECTIONS, 94),
        (QUALITY_WINDOWS, QUALITY_COUNTS, 31),
    ],
)
def test_late_record_rewrite_is_bounded_and_replay_is_noop(
    warehouse, job, result, most_rows
):
    quotes = product(range(1, 150), range(12), (1, 2))
    history = [
        (make_timestamp(n), "bank", day(n), "USD", f"C{code:02}", rate)
        for n, code, rate in quotes
    ]
    job.apply_batch(
        warehouse,
        make_publications_df(
            (record_id, *row) for record_id, row in enumerate(history)
        ),
    )
    late_df = make_publications_df(
        [(len(history), make_timestamp(70), "bank", day(70), "USD", "C00", 3)]
    )
    snapshot_before = warehouse[result].snapshot()
    job.apply_batch(warehouse, late_df)
    assert (
        0 < read_new_segments(warehouse[result], snapshot_before).count() <= most_rows
    )

    state_before_replay = (
        set(Path(warehouse.root).rglob("*.parquet")),
        warehouse[result].snapshot(),
    )
    job.apply_batch(warehouse, late_df)
    assert (
        set(Path(warehouse.root).rglob("*.parquet")),
        warehouse[result].snapshot(),
    ) == state_before_replay


def test_late_or_replayed_batch_does_not_overwrite_newer_rate(warehouse):
    initial_df = make_batches_df([(1, 5, make_payload(make_element("1")))])
    revision_df = make_batches_df([(2, 6, make_payload(make_element("2")))])
    late_df = make_batches_df(
        [
            (3, 4, make_payload(make_element("3"))),
            (4, 9, make_payload(make_element("null"))),
        ]
    )
    for batch_df in (initial_df, revision_df, late_df.union(initial_df)):
        STAGING_LATEST.apply_batch(warehouse, batch_df)
    assert values(warehouse[INCREMENTAL_STAGING].read(), "rate") == [(2,)]


def test_late_rates_update_metrics_of_subsequent_rows(warehouse):
    def apply_and_collect(batch_df):
        WIDE_METRICS.apply_batch(warehouse, batch_df)
        return [
            row[1:]
            for row in values(
                warehouse[LIVE_WIDE].read(), "source_date", "rate", "prev_rate", "ma_7d"
            )
        ]

    assert apply_and_collect(published((1, 1, 2), (2, 3, 4))) == [
        (2, None, 2),
        (4, 2, 3),
    ]
    corrected_rows = [(2, None, 2), (6, 2, 4), (4, 6, 4)]
    assert apply_and_collect(published((3, 2, 6), (9, 1, 2))) == corrected_rows
    assert apply_and_collect(published((5, 1, 100), (3, 2, 6))) == corrected_rows


def test_late_record_updates_or_retracts_correction(warehouse):
    def apply_and_collect(batch_df):
        RATE_CORRECTIONS.apply_batch(warehouse, batch_df)
        return values(warehouse[CORRECTIONS].read(), "record_id", "prev_record_id")

    assert apply_and_collect(published((1, 1, 1), (5, 1, 2), (7, 2, 1), (8, 2, 2))) == [
        (5, 1),
        (8, 7),
    ]
    assert apply_and_collect(published((2, 1, 1))) == [(5, 2), (8, 7)]
    assert apply_and_collect(published((4, 1, 2), (2, 1, 1))) == [(4, 2), (8, 7)]


@pytest.mark.parametrize(
    ("job", "result"),
    [(RATE_CORRECTIONS, CORRECTIONS), (QUALITY_WINDOWS, QUALITY_COUNTS)],
)
def test_bulk_batches_match_single_batch_without_key_lookups(
    warehouse, tmp_path, monkeypatch, job, result
):
    rng = random.Random(1)
    timestamps = rng.choices([make_timestamp(1), make_timestamp(40)], k=60)
    records = [
        (n, ts, "bank", day(n % 3 * 31), "USD", "THB", rng.randrange(3))
        for n, ts in enumerate(timestamps)
    ]
    reference_warehouse = Warehouse(warehouse.spark, str(tmp_path / "at-once"))
    job.apply_batch(reference_warehouse, make_publications_df(records))

    monkeypatch.setattr(monitors, "BULK_ROWS", 0)
    for module in (monitors, merge):
        monkeypatch.setattr(
            module,
            "lookup_side",
            lambda df: pytest.fail("a bulk batch was joined by key"),
        )
    for batch in (records[1::2], records[2::2] + records[1:9], records[:1]):
        job.apply_batch(warehouse, make_publications_df(batch))
    assert_same_rows(warehouse[result].read(), reference_warehouse[result].read())

    state_before_replay = (
        set(Path(warehouse.root).rglob("*.parquet")),
        warehouse[result].snapshot(),
    )
    job.apply_batch(warehouse, make_publications_df(records))
    assert (
        set(Path(warehouse.root).rglob("*.parquet")),
        warehouse[result].snapshot(),
    ) == state_before_replay


def test_bulk_batch_updates_correction_and_rewrites_only_affected_partition(
    warehouse, monkeypatch
):
    monkeypatch.setattr(monitors, "BULK_ROWS", 0)
    RATE_CORRECTIONS.apply_batch(
        warehouse, published((1, 1, 1), (5, 1, 2), (7, 40, 1), (8, 40, 2))
    )
    snapshot_before = warehouse[CORRECTIONS].snapshot()
    RATE_CORRECTIONS.apply_batch(warehouse, published((4, 1, 2), (9, 40, 2)))
    assert values(warehouse[CORRECTIONS].read(), "record_id", "prev_record_id") == [
        (4, 1),
        (8, 7),
    ]
    assert values(
        read_new_segments(warehouse[CORRECTIONS], snapshot_before), "record_id"
    ) == [(4,)]


def test_batch_retried_after_partial_failure_is_counted_once(warehouse):
    batch_df = published((1, 1, 1), (1, 1, 1), (2, 11, 0))
    with stopping_at(warehouse[QUALITY_COUNTS].before_commit):
        QUALITY_WINDOWS.apply_batch(warehouse, batch_df)
    QUALITY_WINDOWS.apply_batch(warehouse, batch_df)
    assert values(
        warehouse[QUALITY_COUNTS].read(), "n_records", "n_bad_rate", "n_future"
    ) == [(2, 1, 1)]
