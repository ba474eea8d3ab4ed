"""Tests for throughput, cycle time, aging and work in progress against hand-computed results."""

from datetime import UTC, datetime

import pytest
from flowgauge.operators.cycles import (
    weighted_cycles,
    cycle_times,
    longest_cycles,
    working_hours_cycle_times,
)
from flowgauge.operators.survival import (
    completion_survival,
    predict_open_card_completion,
)
from flowgauge.operators.throughput import run_chart, throughput
from flowgauge.operators.wip import wip_timeline, workflow_wip
from tests.build import (
    Board,
    at,
    make_boards_df,
    make_cards_df,
    created,
    cycle,
    done,
    history,
    moved,
)
from tests.compare import collect_in_order, rows

pytestmark = pytest.mark.usefixtures("spark")


class TestThroughput:
    def test_counts_completions_and_skips_empty_windows(self):
        events_df = history(
            done("A", "09:10"),
            done("B", "09:40"),
            done("C", "11:05"),
            created("D", "10:00"),
        )
        assert rows(throughput(events_df)) == [
            (at("09:00"), at("10:00"), 2),
            (at("11:00"), at("12:00"), 1),
        ]

    def test_counts_duplicates_and_null_card_ids_but_not_null_timestamps(self):
        events_df = history(
            *[done("A", "10:00")] * 2, done(None, "10:59"), done("B", None)
        )
        assert rows(throughput(events_df)) == [(at("10:00"), at("11:00"), 3)]

    def test_weekly_windows_start_on_thursday(self):
        events_df = history(done("A", at("23:59", day=6)), done("B", at(day=7)))
        assert rows(throughput(events_df, "1 week"), "window_start") == [
            (at(),),
            (at(day=7),),
        ]

    def test_run_chart_zero_fills_empty_hours(self):
        events_df = history(done("A", "09:10"), done("B", "09:20"), done("C", "11:00"))
        assert rows(run_chart(events_df)) == [
            (at("09:00"), 2, 2.0, 2),
            (at("10:00"), 0, 1.0, 2),
            (at("11:00"), 1, 1.0, 3),
        ]

    def test_run_chart_handles_outlier_timestamp(self):
        outlier_ts = datetime(1969, 12, 31, 23, 59, 59, 500, tzinfo=UTC)
        chart_df = run_chart(history(done("A", outlier_ts), done("B", at())))
        assert chart_df.count() == at().timestamp() / 3600 + 2


class TestCycleTimes:
    def test_measures_from_creation_not_from_start_of_work(self):
        events_df = history(
            created("A", "09:00"), moved("A", "11:00"), done("A", "12:00")
        )
        assert rows(cycle_times(events_df)) == [("A", at("09:00"), at("12:00"), 180.0)]

    def test_pairs_every_creation_with_every_completion(self):
        events_df = history(
            created("A", "09:00"), created("A", "10:00"), done("A", "09:30")
        )
        assert rows(cycle_times(events_df), "cycle_minutes") == [(-30.0,), (30.0,)]

    def test_truncates_timestamps_to_seconds_before_subtracting(self):
        events_df = history(created("A", "09:00:00.9"), done("A", "09:00:01.1"))
        assert rows(cycle_times(events_df), "cycle_minutes") == [(1 / 60,)]

    def test_requires_card_id_and_both_events_but_allows_null_timestamp(self):
        unmatched_events = [*cycle(None, 5), created("A", "09:00"), done("B", "09:00")]
        events_df = history(*unmatched_events, created("C", None), done("C", "10:00"))
        assert rows(cycle_times(events_df)) == [("C", None, at("10:00"), None)]

    @pytest.mark.usefixtures("nothing_is_small")
    def test_statistics_and_rankings_avoid_join_explosion_on_duplicates(self):
        events_df = history(*cycle("A", 30) * 5000)
        assert rows(weighted_cycles(events_df), "seconds", "weight") == [
            (1800, 5000 * 5000)
        ]
        assert longest_cycles(events_df, 3).count() == 9

    @pytest.mark.parametrize(
        ("zone", "expected"),
        [("America/New_York", 180.0), ("local", 360.0), ("+05:00", 360.0)],
    )
    def test_working_hours_span_weekend_with_dst_transition(self, zone, expected):
        friday = datetime(2026, 3, 6, 21, tzinfo=UTC)
        monday = datetime(2026, 3, 9, 15, tzinfo=UTC)
        events_df = history(created("A", friday), done("A", monday))
        boards_df = make_boards_df(Board(time_zone=zone))
        result_df = working_hours_cycle_times(events_df, make_cards_df("A"), boards_df)
        assert rows(result_df, "working_minutes") == [(expected,)]


class TestAging:

    def test_completion_prediction_uses_cards_that_reached_the_same_age(self):
        completed_card_events = [
            *cycle("young", 60),
            *cycle("soon", 4 * 1440),
            *cycle("late", 20 * 1440),
        ]
        events_df = history(*completed_card_events, created("open", at(day=18)))
        predictions_df = predict_open_card_completion(
            events_df, make_cards_df("young", "soon", "late", "open")
        )
        assert rows(predictions_df) == [("open", 1, 2, 3, 0.5)]

    def test_survival_treats_open_cards_as_right_censored(self):
        events_df = history(*cycle("A", 30), *cycle("B", 180), created("C", "01:30"))
        assert rows(completion_survival(events_df)) == [
            (0, 3, 1, 0, pytest.approx(2 / 3)),
            (1, 2, 0, 1, pytest.approx(2 / 3)),
            (3, 1, 1, 0, 0.0),
        ]


class TestWorkInProgress:
    def test_wip_is_measured_at_window_end_and_carries_across_days(self):
        events_df = history(
            moved("A", "09:05"), moved("B", "09:30"), done("A", at("10:15", day=3))
        )
        assert collect_in_order(wip_timeline(events_df)) == [
            (at("09:00"), 2, 0, 2, 2),
            (at("10:00", day=3), 0, 1, -1, 1),
        ]

    def test_backward_transition_does_not_decrease_wip(self):
        backward_move = moved("A", "09:10", "doing", "todo")
        events_df = history(
            moved("A", "09:00"), backward_move, moved("A", "09:20"), done("A", "09:30")
        )
        assert rows(wip_timeline(events_df), "wip") == [(1,)]

    def test_wip_is_derived_from_status_and_can_be_negative(self):
        assert rows(
            wip_timeline(history(moved("A", "09:00", "todo", "done"))), "wip"
        ) == [(-1,)]

    def test_custom_workflow_counts_only_transitions_into_or_out_of_wip(self):
        events_df = history(
            moved("A", "09:00", None, " Doing "),
            moved("A", at(day=1), "doing", "REVIEW"),
            moved("A", at(day=2), "review", "todo"),
        )
        result_df = workflow_wip(events_df, ["doing", "Review"])
        assert rows(result_df) == [(at().date(), 1, 0, 1), (at(day=2).date(), 0, 1, 0)]
