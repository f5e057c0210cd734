"""Tests for the command-line interface."""

from datetime import date

import pytest

from giftwright.cli import main
from giftwright.jobs import BATCH_JOBS
from tests.comparing import assert_rows
from tests.exports import ExportBuilder, write_table


def test_refresh_then_report_then_query(spark, warehouse, tmp_path, capsys):
    exports = ExportBuilder()
    exports.sender(1)
    exports.batch(1, gifts=10, accepted=1)
    source = exports.write(tmp_path / "exports")
    main(
        [
            "refresh",
            source,
            warehouse.root,
            "--as-of",
            "2025-06-01",
            "--min-gifts",
            "10",
        ]
    )
    main(["run", "segment_rule_audit", warehouse.root, "--destination", warehouse.root])
    capsys.readouterr()
    main(["query", warehouse.root, "SELECT decided_by FROM segment_rule_audit"])
    assert "|low_acceptance|" in capsys.readouterr().out


def test_load_without_dates_runs_through_latest_export(spark, warehouse, tmp_path):
    exports = ExportBuilder()
    exports.update({"gift_id": 1, "sent_at": "2026-03-10"}, exported_on="2026-04-02")
    source = exports.write(tmp_path / "exports")
    main(
        ["run", "acceptance_rate_incremental", source, "--destination", warehouse.root]
    )
    cohorts_df = warehouse.read("fct_acceptance_rate").select("sent_date", "gifts_sent")
    assert_rows(cohorts_df, (date(2026, 3, 10), 1))


def test_stream_processes_available_data_and_stops(spark, empty, warehouse, tmp_path):
    exports = ExportBuilder()
    update = exports.update(exports.gift(None, "2025-01-01", accepted=True))
    write_table(tmp_path / "landing" / "1.parquet", "gift_updates", [update])
    main(["stream", "gift_upsert", str(tmp_path / "landing"), empty, warehouse.root])
    assert_rows(
        warehouse.read("gift_states").select("gift_id", "furthest_stage"),
        (1, "accepted"),
    )


def test_missing_export_is_reported_without_traceback(spark, tmp_path, capsys):
    with pytest.raises(SystemExit, match="2"):
        main(["run", "stg_users", str(tmp_path)])
    assert "users is missing" in capsys.readouterr().err


def test_usage_errors_are_reported_without_traceback(warehouse, empty, capsys):
    invalid_commands = {
        "cannot be negative": [
            "refresh",
            empty,
            warehouse.root,
            "--maturity-days",
            "-1",
        ],
        "takes no load dates": [
            "run",
            "stg_users",
            empty,
            "--load-dates",
            "2026-01-07",
        ],
        "`gifts` cannot be found": ["query", warehouse.root, "SELECT * FROM gifts"],
    }
    for expected_error, command in invalid_commands.items():
        with pytest.raises(SystemExit, match="2"):
            main(command)
        assert expected_error in capsys.readouterr().err


def test_superseded_folders_are_listed(spark, warehouse, capsys):
    warehouse.replace("numbers", spark.range(1))
    superseded = warehouse.folders("numbers")
    warehouse.replace("numbers", spark.range(2))
    main(["unused", warehouse.root])
    assert capsys.readouterr().out.splitlines() == superseded


def test_every_batch_job_is_listed_with_description(capsys):
    main(["list"])
    output_lines = capsys.readouterr().out.splitlines()
    descriptions = dict(
        line.strip().split(": ", 1) for line in output_lines if line.startswith(" ")
    )
    assert all(descriptions[f"run {name}"].endswith(".") for name in BATCH_JOBS)
