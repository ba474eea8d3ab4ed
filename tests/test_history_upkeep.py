"""Tests for status periods, cold storage of completed cards and live count reconciliation."""

from flowgauge.jobs import incremental
from flowgauge.jobs.retirement import TieredHistory
from flowgauge.plans.reports import reconcile_throughput
from tests.build import at, created, done, history, moved, make_records_df, write_tables
from tests.compare import rows


def test_late_events_split_and_shift_status_periods_idempotently(spark, tmp_path):
    history_df = history(
        created("A", "09:00"), done("A", "12:00", "A-3"), created("B", "08:00")
    )
    superseded_event = moved("A", "10:00", target="blocked", event_id="A-1")
    first_batch_df = make_records_df(
        moved("A", "10:00", event_id="A-2"), superseded_event
    )
    second_batch_df = make_records_df(done("A", "11:00", "A-3"), first_offset=2)
    for batch_df in first_batch_df, second_batch_df, first_batch_df:
        incremental.update_status_periods(history_df, batch_df, str(tmp_path))
    table = incremental.status_table(spark, str(tmp_path))
    assert rows(table.read()) == [
        ("A", "doing", at("10:00"), at("11:00")),
        ("A", "done", at("11:00"), None),
        ("A", "todo", at("09:00"), at("10:00")),
        ("B", "todo", at("08:00"), None),
    ]
    assert table.read_versions([3]).isEmpty()


def test_retire_does_not_lose_or_duplicate_events_across_interruptions_and_cutoffs(
    spark, tmp_path
):
    early_events = [created("A", None), created("A", "09:00"), done("A", "09:30")]
    later_events = [created("B", "09:00"), done("B", "09:40"), moved("B", "10:00")]
    ineligible_events = [created("C", "08:00"), done("C", None), done(None, "09:00")]
    tiered_history = TieredHistory(spark, str(tmp_path))
    tiered_history.start(history(*early_events, *later_events, *ineligible_events))
    metric_cols = "window_start", "completed", "cycles", "wip"
    metrics_before = rows(tiered_history.hourly_figures(), *metric_cols)
    assert metrics_before[2] == (at("09:00"), 3, 3, -3)

    tiered_history.retire(at("10:00"))
    (tmp_path / "history" / "version=1" / "attempt=0" / "_SUCCESS").unlink()
    assert tiered_history.cold_events().isEmpty()
    for cutoff, expected_cold, expected_hot in (
        "10:00",
        early_events,
        later_events + ineligible_events,
    ), ("11:00", early_events + later_events, ineligible_events):
        tiered_history.retire(at(cutoff))
        assert rows(tiered_history.cold_events()) == rows(history(*expected_cold))
        assert rows(tiered_history.events()) == rows(history(*expected_hot))
        assert rows(tiered_history.hourly_figures(), *metric_cols) == metrics_before
    assert not any(
        "/cold/" in path for path in tiered_history.hourly_figures().inputFiles()
    )


def test_reconciliation_reports_completions_arriving_after_window_is_finalized(
    spark, tmp_path
):
    event_times_by_week = [["09:10", "10:20"], ["09:50", "07:00", "10:30", "11:10"]]
    records = [
        (week, offset, at(day=7 * week), "A", done("A", event_time).as_json())
        for week, event_times in enumerate(event_times_by_week)
        for offset, event_time in enumerate(event_times)
    ]
    result_df = reconcile_throughput(
        spark, write_tables(tmp_path, topic_records=records)
    )
    assert rows(result_df.drop("window_end")) == [
        (at("07:00"), 0, 1, 1),
        (at("09:00"), 1, 2, 1),
        (at("10:00"), 2, 2, 0),
    ]
