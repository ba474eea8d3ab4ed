"""Tests for the CLI commands, from publishing events to generating the report."""

import json
import subprocess
import sys

import pytest

from flowgauge.cli import main
from flowgauge.cli.options import start_position
from flowgauge.jobs import history as stored
from flowgauge.jobs import incremental
from flowgauge.jobs.retirement import TieredHistory
from flowgauge.streaming.throughput import board_throughput_table
from tests.build import Card, as_records, at, created, done, moved, write_tables
from tests.compare import rows

EVENTS = [
    created("A", "09:00", "A-1"),
    moved("A", "09:10", event_id="A-2"),
    done("A", "09:30", "A-3"),
    created("B", "09:00", "B-1"),
    done("B", "12:00", "B-3"),
]


@pytest.fixture
def run(spark, tmp_path, capsys):
    """Provide a CLI runner that expands ~ to a directory of test tables and returns stdout."""
    topic_records = as_records([*EVENTS, done("A", "10:00", "A-5"), "not JSON"])
    write_tables(
        tmp_path, board_events=EVENTS, topic_records=topic_records, cards=[Card("A")]
    )

    def run_cli(command, *extra_args):
        main(
            [arg.replace("~", str(tmp_path)) for arg in [*command.split(), *extra_args]]
        )
        return capsys.readouterr().out

    return run_cli


def test_publish_consume_snapshot_and_report(run):
    publish_command = "publish --events ~/board_events.parquet --folder ~/topic"
    assert run(publish_command) == "5 records sent to board.events\n"
    assert run(f"{publish_command} --resume") == "0 records sent to board.events\n"
    run("consume --folder ~/topic --start earliest --drain --out ~/hours")
    run("snapshot --events ~/board_events.parquet --out ~/metrics")
    report_command = "report --metrics-dir ~/metrics --throughput ~/hours"
    report = json.loads(run(f"{report_command} --json --sla-minutes 60"))
    assert (report["total_completed"], report["sla"]["attainment_pct"]) == (1, 50.0)
    assert "Slowest cards" in run(report_command)


def test_end_to_end_builds_report_from_replayed_history(run):
    run(
        "replay --events ~/board_events.parquet --folder ~/topic --checkpoint ~/progress --drain"
    )
    report = json.loads(run("end-to-end --folder ~/topic --out ~/all"))
    assert report["cycle_time_minutes"]["max_minutes"] == 180.0
    assert "sla" not in report


def test_consume_without_output_dir_prints_every_updated_window(tmp_path, pytestconfig):
    write_tables(
        tmp_path, topic_records=as_records(done("A", at(day=day)) for day in range(25))
    )
    topic_args = [
        "--folder",
        tmp_path / "topic_records.parquet",
        "--start",
        "earliest",
        "--drain",
    ]
    command = [sys.executable, "-m", "flowgauge", "consume", *topic_args]
    stdout = subprocess.check_output(
        command, cwd=pytestconfig.rootpath, text=True, timeout=300
    )
    assert stdout.count(":00|1        |") == 25


def test_by_week_processes_backlog_from_past_start_time(spark, run, tmp_path):
    command = "live archive --folder ~/topic_records.parquet --out ~/archive --by-week"
    with pytest.raises(SystemExit, match="needs a start in the past"):
        run(command)
    run(f"{command} --start 2026-01-01T00:00:05")
    assert rows(spark.read.parquet(str(tmp_path / "archive")), "msg_offset") == [
        (5,),
        (6,),
    ]


def test_live_job_receives_cli_options(spark, run, tmp_path):
    command = "live board-throughput --folder ~/topic_records.parquet --start earliest --out ~/o"
    with pytest.raises(SystemExit, match="needs --cards"):
        run(command)
    run(f"{command} --drain --cards ~/cards.parquet --checkpoint ~/progress")
    counts_df = board_throughput_table(spark, str(tmp_path / "o")).read()
    assert rows(counts_df, "completed") == [(2,)] * 4
    assert (tmp_path / "progress" / "commits").is_dir()


def test_table_maintenance_commands(spark, run, tmp_path):
    events_arg = "--events ~/board_events.parquet"
    topic_arg = "--folder ~/topic_records.parquet"
    run(f"validate {topic_arg} --out ~/judged")
    quarantine_df = stored.read_quarantine(spark, str(tmp_path / "judged"))
    assert rows(quarantine_df, "verdict") == [("malformed",)]
    run(f"dedupe {events_arg} --out ~")
    run(f"merge {topic_arg} --history ~/deduplicated")
    assert stored.read_history(spark, str(tmp_path / "deduplicated")).count() == 6
    run(f"backfill {events_arg} {topic_arg} --out ~/hours")
    assert (
        incremental.throughput_table(spark, str(tmp_path / "hours")).read().count() == 3
    )
    run(f"refresh {events_arg} {topic_arg} --out ~/cycles")
    assert (
        incremental.cycle_snapshot(spark, str(tmp_path / "cycles")).read().count() == 3
    )


def test_query_prints_or_writes_results_without_overwriting(spark, run, tmp_path):
    assert "180.0" in run("query top_slowest --data ~")
    run("query top_slowest --data ~ --out ~/slowest")
    assert rows(spark.read.parquet(str(tmp_path / "slowest"))) == [
        ("A", 30.0),
        ("B", 180.0),
    ]
    with pytest.raises(SystemExit, match="already exists"):
        run("query top_slowest --data ~ --out ~/slowest")


def test_query_receives_cli_options(run):
    assert "|2 " in run("query throughput --data ~ --window", "1 day")
    assert "30.0" not in run("query top_slowest --data ~ --n 1")
    assert "|50.0 " in run("query sla_attainment --data ~ --targets 45")
    assert "|A " in run("query predict_cycle_time --data ~ --cutoff 2026-01-01")
    with pytest.raises(SystemExit, match="does not take --n"):
        run("query throughput --data ~ --n 1")


def test_history_maintenance_and_reconciliation_commands(spark, run, tmp_path):
    events_arg = "--events ~/board_events.parquet"
    topic_arg = "--folder ~/topic_records.parquet"
    run(f"periods {events_arg} {topic_arg} --out ~/periods")
    assert (
        incremental.status_table(spark, str(tmp_path / "periods")).read().count() == 5
    )
    run(f"retire {events_arg} --out ~/working --cutoff 2026-01-01T10:00")
    assert TieredHistory(spark, str(tmp_path / "working")).cold_events().count() == 3
    run(f"consume {topic_arg} --start earliest --drain --out ~/hours")
    assert "recounted" in run(f"reconcile {events_arg} --throughput ~/hours")


def test_start_time_without_offset_defaults_to_utc():
    assert start_position("2026-01-01T09:00") == at("09:00")
    assert start_position("2026-01-01T10:00+01:00") == at("09:00")


def test_purge_removes_deleted_cards_from_compacted_archive(run, tmp_path):
    run(
        "live archive --folder ~/topic_records.parquet --start earliest --drain --out ~/archive"
    )
    run("compact --archive ~/archive --records-per-file 4")
    for small_file in tmp_path.glob("archive/event_date=*/*.parquet"):
        small_file.unlink()
    run("snapshot --events ~/archive --with-throughput --out ~/metrics")
    run(
        "purge --events ~/archive --metrics-dir ~/metrics --cards ~/cards.parquet --out ~/purged"
    )
    report = run(
        "report --metrics-dir ~/purged --throughput ~/purged/throughput --json"
    )
    assert '"A"' in report and '"B"' not in report
