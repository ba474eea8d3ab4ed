"""Tests for batch jobs that persist their results, including rerun behaviour."""

import pytest

from flowgauge.jobs import history as stored
from flowgauge.jobs import incremental, snapshots
from flowgauge.jobs.end_to_end import run_report_pipeline
from flowgauge.jobs.publishing import publish
from flowgauge.sources.topic import FolderTopic
from flowgauge.sources.upsert import UpsertTable
from tests.build import at, created, cycle, done, history, moved, make_records_df
from tests.compare import rows


@pytest.fixture
def out(tmp_path):
    return str(tmp_path / "out")


def test_snapshots_overwrite_only_their_own_directories(spark, tmp_path):
    (tmp_path / "notes.txt").write_text("keep me")
    snapshots.write_snapshots(history(*cycle("old", 5)), str(tmp_path))
    events_df = history(created("A", "09:00"), moved("A", "09:30"), done("A", "12:00"))
    snapshots.write_snapshots(events_df, str(tmp_path))
    cycles_df, wip_df = (
        spark.read.parquet(str(tmp_path / name)) for name in ("cycle_times", "wip")
    )
    assert rows(cycles_df) == [("A", at("09:00"), at("12:00"), 180.0)]
    assert rows(wip_df) == [(at("09:00"), 1, 0, 1, 1), (at("12:00"), 0, 1, -1, 0)]
    assert (tmp_path / "notes.txt").exists()


def test_deduplication_keeps_the_earliest_version_of_each_event(spark, out):
    earliest = done("A", "09:00", "A-3")
    no_id_event = done("A", "09:00")
    versions = [
        earliest._replace(ts=None),
        earliest._replace(ts=at("10:00")),
        earliest,
        earliest,
    ]
    for _ in range(2):
        stored.write_deduplicated(
            history(*versions, no_id_event, no_id_event, done("B", None)), out
        )
    assert rows(stored.read_deduplicated(spark, out)) == [
        (*no_id_event, 2, 1),
        (*done("B", None), 1, 1),
        (*earliest, 4, 3),
    ]


def test_validation_reports_first_error_and_quarantines_raw_record(spark, out):
    valid_event = done("A", "09:00", "A-3")
    # Deliberately invalid records, ordered by validation rule precedence.
    invalid_records = {
        "malformed": valid_event.as_json()[:-1],
        "missing_id": valid_event._replace(event_id="", ts=None),
        "bad_ts": valid_event._replace(ts="soon", event_type="card_edited"),
        "unknown_type": valid_event._replace(event_type="Card_Done", to_status=None),
        "unknown_status": valid_event._replace(from_status="review"),
        "type_mismatch": valid_event._replace(event_type="card_moved"),
        "key_mismatch": valid_event.as_json(),
    }
    stored.write_validated(make_records_df(*invalid_records.values(), valid_event), out)
    quarantined = rows(
        stored.read_quarantine(spark, out), "msg_offset", "verdict", "msg_value"
    )
    assert [verdict for _, verdict, _ in quarantined] == list(invalid_records)
    assert quarantined[0][2] == invalid_records["malformed"]
    assert rows(stored.read_valid(spark, out)) == [(0, 7, *valid_event, "ok")]


def test_merge_rerun_completes_partial_merge(spark, out):
    existing = created("A", "09:00", "A-1")
    move_event = moved("A", None, event_id="A-2")
    done_event = done("A", "11:00", "A-3")
    history(existing, existing).write.parquet(out)
    stored.merge_into_history(make_records_df(move_event), out)
    records_df = make_records_df(
        move_event,
        existing,
        done_event,
        done_event._replace(ts=at("08:00")),
        done("B", "09:00"),
    )
    for _ in range(2):
        stored.merge_into_history(records_df, out)
    assert rows(stored.read_history(spark, out)) == [
        (*existing, "history"),
        (*existing, "history"),
        (*move_event, "topic"),
        (*done_event, "topic"),
    ]


def test_overlapping_backfills_add_each_record_once(spark, out):
    existing = done("A", "09:00", "A-3")
    events_df = history(existing, done("B", "10:00", "B-3"))
    late = done("C", "10:30", "C-3")
    new = done("D", "11:00", "D-3")
    for batch in (
        [existing, late],
        [existing, late, late, new],
        [existing, late, late, new],
    ):
        incremental.backfill_throughput(events_df, make_records_df(*batch), out)
    hourly_df = incremental.throughput_table(spark, out).read().drop("window_end")
    assert rows(hourly_df) == [
        (at("09:00"), 1, 0, "kept"),
        (at("10:00"), 3, 2, "updated"),
        (at("11:00"), 1, 1, "inserted"),
    ]


def test_refresh_writes_only_affected_cards_and_retains_earlier_records(spark, out):
    events_df = history(*cycle("untouched", 5), *cycle("A", 10))
    first_batch_df = make_records_df(
        done("A", "01:00", "A-9"), created("B", "01:00", "B-1")
    )
    incremental.refresh_cycle_snapshot(events_df, first_batch_df, out)
    second_batch_df = make_records_df(done("B", "01:30", "B-3"), first_offset=2)
    for _ in range(2):
        incremental.refresh_cycle_snapshot(events_df, second_batch_df, out)
    snapshot_df = incremental.cycle_snapshot(spark, out).read()
    assert rows(snapshot_df, "card_id", "cycle_minutes", "refreshed") == [
        ("A", 10.0, True),
        ("A", 60.0, True),
        ("B", 30.0, True),
        ("untouched", 5.0, False),
    ]
    assert rows(spark.read.parquet(f"{out}/version=2"), "card_id") == [("B",)]


def test_backfill_recovers_from_previous_failed_run(spark, out, monkeypatch):
    def failing_merge(*_, **__):
        raise OSError("made-up outage")

    with monkeypatch.context() as patched, pytest.raises(OSError):
        patched.setattr(UpsertTable, "merge", failing_merge)
        incremental.backfill_throughput(
            history(), make_records_df(done("A", "09:00", "A-3")), out
        )
    incremental.backfill_throughput(history(), make_records_df(), out)
    assert rows(incremental.throughput_table(spark, out).read(), "added") == [(1,)]


def test_report_pipeline_accumulates_totals_across_runs(spark, tmp_path, out):
    def generate_card_events(days):
        for day in days:
            card_id = f"C{day}"
            yield from (
                *cycle(card_id, 10 + day, at(day=day)),
                moved(card_id, at("00:05", day)),
            )

    topic = FolderTopic(str(tmp_path / "topic"))
    metric_cols = ("cards", "total_completed", "current_wip")
    publish(history(*generate_card_events(range(20))), topic)
    assert rows(run_report_pipeline(spark, topic, out), *metric_cols) == [(20, 19, 0)]
    publish(history(*generate_card_events(range(20, 30))), topic)
    assert rows(
        run_report_pipeline(spark, topic, out), *metric_cols, "max_minutes"
    ) == [(30, 29, 0, 39.0)]
