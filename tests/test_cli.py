"""End-to-end CLI tests, from an empty directory to a report. The API responses and corrupt files are synthetic."""

import json

import pytest

from ratehouse.cli import main
from ratehouse.schemas import IMPORTED, MIRROR, RAW, STAGING, WIDE
from ratehouse.session import CHECKPOINT_SETTING, work_folder
from tests.awkward_tables import make_timestamp, make_element, make_payload
from tests.rows import (
    assert_same_rows,
    make_batches_df,
    day,
    make_publications_df,
    values,
)


def run_cli(*args: object) -> int:
    return main(["--run-date", "2024-01-10", *map(str, args)])


def test_warehouse_can_be_built_tested_and_queried(spark, tmp_path):
    root = tmp_path / "rates of 100%"
    inbox_dir = tmp_path / "answers"
    report_dir = tmp_path / "report"
    inbox_dir.mkdir()

    (inbox_dir / "first.json").write_text(
        make_payload(make_element("34"), make_element("35", '"2024-01-03"'))
    )
    assert run_cli("bootstrap", root) == 0
    assert run_cli("daily", root, "--inbox", inbox_dir) == 0
    assert run_cli("audit", root) == 0
    assert (
        run_cli(
            "query", "analytics.trends.latest_rate_board", root, "--output", report_dir
        )
        == 0
    )
    assert values(
        spark.read.parquet(str(report_dir)), "target_currency", "rate", "age_days"
    ) == [("THB", 35, 7)]

    (inbox_dir / "second.json").write_text(
        make_payload(make_element("36", '"2024-01-11"'))
    )
    assert run_cli("land", root, inbox_dir) == 0
    assert run_cli("build", root, "--gate", "stop", "--from-mirror") == 0
    assert run_cli("build", root, "--gate", "stop") == 1
    assert run_cli("test", root) == 1


def test_daily_stages_published_rates_and_sync_repairs_mirror(warehouse, tmp_path):
    published_path = str(tmp_path / "published")
    make_publications_df(
        (n, make_timestamp(n), "central_ref", day(n), "USD", "THB", n) for n in (10, 11)
    ).write.parquet(published_path)
    assert (
        run_cli("daily", warehouse.root, "--published", published_path, "--incremental")
        == 0
    )
    assert values(warehouse[STAGING].read(), "source_date", "rate") == [(day(10), 10)]

    warehouse[MIRROR].replace(make_batches_df([(1, 1, "[]"), (7, 1, "[]")]))
    assert run_cli("sync", warehouse.root, "--repair") == 0
    warehouse[RAW].append(make_batches_df([(2, 1, "[2]")]))
    assert run_cli("sync", warehouse.root) == 0
    assert_same_rows(warehouse[RAW].read(), warehouse[MIRROR].read())


def test_test_command_preserves_gated_build_and_loads_suites_from_file(
    warehouse, tmp_path
):
    warehouse[RAW].append(
        make_batches_df(
            [
                (
                    1,
                    3,
                    make_payload(
                        make_element("34"), make_element("-1", '"2024-01-03"')
                    ),
                )
            ]
        )
    )
    assert run_cli("build", warehouse.root, "--gate", "hold-back") == 0
    assert run_cli("test", warehouse.root) == 1
    for max_rate, exit_code in ((34, 0), (33, 1)):
        suites_path = tmp_path / f"up_to_{max_rate}.json"
        suites_path.write_text(
            json.dumps(
                {
                    "mine": [
                        {
                            "test": "accepted_range",
                            "column": "rate",
                            "highest": max_rate,
                        }
                    ]
                }
            )
        )
        assert run_cli("test", warehouse.root, "--suites", suites_path) == exit_code
    assert values(warehouse[WIDE].read(), "rate") == [(34,)]


def test_import_with_corrupt_file_loads_valid_files_and_exits_nonzero(
    warehouse, tmp_path
):
    exports_dir = tmp_path / "exports"
    exports_dir.mkdir()
    (exports_dir / "good.jsonl").write_text('{"id": 1}\r\n\r\n{"id": 2}')
    (exports_dir / "cut.jsonl").write_text('{"id": 3}\n{"id": 4')
    assert run_cli("import", warehouse.root, exports_dir) == 1
    assert values(warehouse[IMPORTED].read(), "id") == [(1,), (2,)]


@pytest.mark.parametrize(
    "name", ["no.such", "analytics.trends", "analytics.trends.gaps", "not a name"]
)
def test_unknown_query_is_usage_error(name, capsys):
    with pytest.raises(SystemExit):
        main(["query", name, "tables"])
    assert "is not a query" in capsys.readouterr().err


def test_work_folder_is_under_session_checkpoint_dir(spark):
    assert work_folder(spark, "job").startswith(
        spark.conf.get(CHECKPOINT_SETTING) + "/"
    )
