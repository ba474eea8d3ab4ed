"""Tests for physical plans: predicate pushdown, shuffle counts, no cross joins or Python UDFs."""

import re

import pytest

from flowgauge.plans.catalog import QUERIES

pytestmark = pytest.mark.usefixtures("nothing_is_small")


@pytest.fixture
def plan_of(spark, empty_dir, capsys):
    def explain(name, data_dir=empty_dir):
        QUERIES[name](spark, data_dir).explain("formatted")
        return capsys.readouterr().out

    return explain


def test_throughput_prunes_columns_and_pushes_down_filter(plan_of):
    plan = plan_of("throughput")
    assert "ReadSchema: struct<event_type:string,ts:timestamp>" in plan
    assert "EqualTo(event_type,card_done)" in plan


@pytest.mark.parametrize(
    ("name", "shuffles"),
    [
        ("decode_events", 0),
        ("throughput", 1),
        ("lifecycle_audit", 1),
        ("flow_efficiency", 1),
        ("missing_event_steps", 1),
        ("cycle_times", 2),
        ("top_slowest", 2),
        ("status_transitions", 2),
        ("sla_attainment", 3),
    ],
)
def test_plan_has_expected_shuffle_count(plan_of, name, shuffles):
    assert len(re.findall(r"\(\d+\) Exchange", plan_of(name))) == shuffles


def test_decode_events_parses_json_once(plan_of):
    assert plan_of("decode_events").count("from_json") == 1


@pytest.mark.parametrize(
    "name",
    [
        "aging_wip",
        "cumulative_flow",
        "flow_report",
        "rolling_cycle_forecast",
        "time_in_status",
        "working_hours_cycle_times",
    ],
)
def test_hot_key_plans_use_only_equi_joins_and_no_python_udfs(
    plan_of, unruly_dir, name
):
    assert not re.search(
        "CartesianProduct|NestedLoopJoin|Python", plan_of(name, unruly_dir)
    )
