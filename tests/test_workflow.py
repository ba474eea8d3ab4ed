"""Tests for status workflow metrics, team metrics and data quality, with hand-computed results."""

import pytest

from flowgauge.model import RECORD_SCHEMA
from flowgauge.operators import occupancy, quality, statuses, teams, topic_health
from tests.build import (
    Board,
    Card,
    at,
    make_boards_df,
    make_cards_df,
    created,
    done,
    make_df,
    history,
    moved,
)
from tests.compare import rows

pytestmark = pytest.mark.usefixtures("spark")

# Card A is started, moved back, restarted (duplicate event), completed and reopened two days later.
REWORK_EVENTS = [
    created("A", "09:00"),
    moved("A", "09:10"),
    moved("A", "09:30", "doing", "todo"),
    moved("A", "10:00"),
    moved("A", "10:00"),
    done("A", "10:40"),
    moved("A", at("10:40", day=2), "todo", "review"),
]


def test_path_variants_end_at_first_completion():
    assert rows(
        statuses.path_variants(history(*REWORK_EVENTS, created("B", "09:00")))
    ) == [
        ("todo", False, 1, 50.0, 0.0),
        ("todo > doing > todo > doing > done", True, 1, 50.0, 100.0),
    ]


def test_flow_efficiency_splits_cycle_time_into_waiting_and_active_time():
    assert rows(statuses.flow_efficiency(history(*REWORK_EVENTS))) == [
        ("A", 100, 40, 60, 0, 60)
    ]


def test_time_in_status_leaves_only_last_interval_open():
    assert rows(
        statuses.time_in_status(history(*REWORK_EVENTS), make_cards_df("A"))
    ) == [
        (1, "doing", 2, 0, 60.0, 20.0, 40.0),
        (1, "done", 1, 0, 2880.0, 2880.0, 2880.0),
        (1, "review", 0, 1, 0.0, None, None),
        (1, "todo", 2, 0, 40.0, 10.0, 30.0),
    ]


def test_status_transitions_deduplicate_events_and_detect_from_status_mismatch():
    assert rows(statuses.status_transitions(history(*REWORK_EVENTS))) == [
        ("doing", "done", 1, 1, 0, 40.0),
        ("doing", "todo", 1, 1, 0, 20.0),
        ("done", "review", 1, 1, 1, 2880.0),
        ("todo", "doing", 2, 1, 0, 20.0),
    ]


def test_cumulative_flow_forward_fills_status_on_days_with_events():
    events = history(
        *REWORK_EVENTS, created("unlisted", at(day=1)), created("unlisted", at(day=5))
    )
    assert rows(occupancy.cumulative_flow(events, make_cards_df("A"))) == [
        (1, at(day=day).date(), status, 1)
        for day, status in [(0, "done"), (1, "done"), (2, "review"), (5, "review")]
    ]


def test_simultaneous_status_changes_do_not_split_wip_limit_breach():
    starts = [
        moved("A", "09:00"),
        moved("B", "10:00"),
        moved("C", "11:00"),
        moved("A", "13:00"),
    ]
    events = history(*starts, done("A", "11:00"), done("B", "12:00"))
    boards = make_boards_df(Board(wip_limit=1))
    assert rows(
        occupancy.wip_limit_breaches(events, make_cards_df(*"ABC"), boards)
    ) == [
        (1, at("10:00"), at("12:00"), 1, 2),
        (1, at("13:00"), None, 1, 2),
    ]


def test_weekly_rollup_compares_with_previous_calendar_week():
    events = history(*(done("A", at(day=day)) for day in (0, 1, 7, 21)))
    rollup = teams.weekly_rollup(
        events, make_cards_df("A"), make_boards_df(Board(team_id=None))
    )
    assert rows(rollup.where("scope = 'team'").drop("scope", "board_id")) == [
        (at(day=0), None, 2, 1, 2),
        (at(day=7), None, 1, 1, -1),
        (at(day=21), None, 1, 1, 1),
    ]


def test_throughput_alerts_detect_drop_on_day_with_no_completions():
    baseline = [
        done(card_id, at(day=day)) for card_id in "AAABBB" for day in (0, 7, 14, 21)
    ]
    events = history(*baseline, *[done("B", at(day=28))] * 7, done("B", at(day=29)))
    lookups = make_cards_df(Card("A", 1), Card("B", 2)), make_boards_df(
        Board(1, 10), Board(2, 20)
    )
    assert rows(teams.throughput_alerts(events, *lookups)) == [
        (10, at(day=28).date(), 0, 3.0, "drop"),
        (20, at(day=28).date(), 7, 3.0, "spike"),
    ]


def test_sequence_gap_detection_ignores_malformed_event_ids():
    ids = [
        "A-0",
        "A-03",
        "A-4",
        "A-999999999",
        "x-\ny--2",
        "-2",
        "7",
        "B-2\n",
        "C-1234567890",
    ]
    events = history(*(moved(None, None, event_id=event_id) for event_id in ids))
    assert rows(quality.find_missing_steps(events)) == [
        ("A", 1, 2, 2),
        ("A", 5, 999_999_998, 999_999_994),
        ("x-\ny-", 1, 1, 1),
    ]


def test_lateness_is_measured_only_against_strictly_earlier_arrivals():
    arrivals = [
        ("12:00", "10:10"),
        ("12:00", "09:30"),
        ("12:01", "09:59"),
        ("12:02", "08:00"),
    ]
    records = [
        (0, offset, at(append_time), "A", done("A", event_time).as_json())
        for offset, (append_time, event_time) in enumerate(arrivals)
    ]
    assert rows(
        topic_health.lateness_profile(make_df(records, RECORD_SCHEMA), [10, 11, 71])
    ) == [
        (10, 4, 2, 2, 50.0),
        (11, 4, 1, 1, 25.0),
        (71, 4, 0, 0, 0.0),
    ]
