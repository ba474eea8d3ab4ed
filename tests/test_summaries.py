"""Tests for metric summaries and the JSON and text report formats."""

import json

import pytest

from flowgauge.jobs.report import report_to_dict, as_json, as_text
from flowgauge.operators import summaries
from tests.build import at, make_df
from tests.compare import collect_in_order, rows

pytestmark = pytest.mark.usefixtures("spark")


def make_cycle_times_df(*minutes):
    records = [(f"C{i}", value) for i, value in enumerate(minutes, start=1)]
    return make_df(records, "card_id string, cycle_minutes double")


def make_hourly_metric_df(column, *values):
    records = [(at(f"{hour:02}:00"), value) for hour, value in enumerate(values)]
    return make_df(records, f"window_start timestamp, {column} bigint")


@pytest.mark.parametrize(
    ("minutes", "expected"),
    [
        ([60, 120, 240], (3, 140.0, 120.0, 240.0, 240.0, 240.0)),
        ([10] * 19 + [1000], (20, 59.5, 10.0, 10.0, 10.0, 1000.0)),
        ([30, 90, None], (3, 60.0, 30.0, 90.0, 90.0, 90.0)),
        ([-0.25], (1, -0.3, -0.3, -0.3, -0.3, -0.3)),
        ([None], (1, None, None, None, None, None)),
        ([], (0, None, None, None, None, None)),
    ],
)
def test_cycle_time_summary(minutes, expected):
    assert rows(summaries.cycle_time_summary(make_cycle_times_df(*minutes))) == [
        expected
    ]


def test_sla_target_is_inclusive_and_null_cycle_times_count_as_misses():
    result_df = summaries.sla_attainment(
        make_cycle_times_df(-5, 60, 90, None, 120, 121), [10, 60, 120]
    )
    assert rows(result_df) == [
        (10.0, 6, 1, 16.7),
        (60.0, 6, 2, 33.3),
        (120.0, 6, 4, 66.7),
    ]


def test_attainment_without_cycles_is_zero():
    assert rows(summaries.sla_attainment(make_cycle_times_df(), [60])) == [
        (60.0, 0, 0, 0.0)
    ]


def test_top_slowest_breaks_ties_by_card_id_and_sorts_nulls_last():
    slowest_df = summaries.top_slowest(
        make_cycle_times_df(None, 60, 300, 60, None), n=4
    )
    assert collect_in_order(slowest_df) == [
        ("C3", 300.0),
        ("C2", 60.0),
        ("C4", 60.0),
        ("C1", None),
    ]


def build_flow_report(target_minutes=None):
    metric_dfs = (
        make_cycle_times_df(30, 90),
        make_hourly_metric_df("completed", 2, 3),
        make_hourly_metric_df("wip", 4, 1),
    )
    return summaries.flow_report(*metric_dfs, target_minutes)


def test_report_as_json():
    assert json.loads(as_json(build_flow_report(target_minutes=60))) == {
        "cycle_time_minutes": {
            "cards": 2,
            "avg_minutes": 60.0,
            "median_minutes": 30.0,
            "p85_minutes": 90.0,
            "p95_minutes": 90.0,
            "max_minutes": 90.0,
        },
        "total_completed": 5,
        "current_wip": 1,
        "slowest_cards": [
            {"card_id": "C2", "cycle_minutes": 90.0},
            {"card_id": "C1", "cycle_minutes": 30.0},
        ],
        "sla": {"target_minutes": 60.0, "attainment_pct": 50.0},
    }


def test_report_includes_sla_section_unless_target_is_none():
    assert (
        report_to_dict(build_flow_report(target_minutes=0))["sla"]["attainment_pct"]
        == 0.0
    )
    assert "sla" not in report_to_dict(build_flow_report())


def test_report_as_text():
    lines = [
        line.split()
        for line in as_text(build_flow_report(target_minutes=60)).splitlines()
    ]
    assert ["total", "completed", "5"] in lines
    assert ["within", "60", "min", "50.0%"] in lines
    assert lines[-2:] == [["C2", "90.0"], ["C1", "30.0"]]


def test_report_includes_all_keys_for_empty_input():
    report_df = summaries.flow_report(
        make_cycle_times_df(),
        make_hourly_metric_df("completed"),
        make_hourly_metric_df("wip"),
    )
    report_dict = json.loads(as_json(report_df))
    assert list(report_dict.pop("cycle_time_minutes").values()) == [
        0,
        None,
        None,
        None,
        None,
        None,
    ]
    assert report_dict == {"total_completed": 0, "current_wip": 0, "slowest_cards": []}
    assert "None" not in as_text(report_df)
