"""Tests that compare queries on small datasets with hand-calculated results."""

import pytest

from flowgauge.operators import summaries
from flowgauge.plans.catalog import QUERIES
from tests.build import (
    Board,
    Card,
    at,
    created,
    cycle,
    done,
    make_df,
    moved,
    write_tables,
)
from tests.compare import rows

# Cycle times in minutes: board 1 has 60, 60, 120 and null; board 2 has -1. Card X has no board.
EVENTS = [
    created("A", "09:00:00.9"),
    moved("A", "09:30"),
    *[done("A", "10:00")] * 2,
    created("B", "10:00"),
    moved("B", "10:30", "doing", "todo"),
    done("B", "12:00"),
    done("B", None),
    created("C", "23:31"),
    done("C", "23:30"),
    moved("C", "23:40", "done", "doing"),
    *cycle("X", 0, "09:00"),
]
CARDS = [Card("A", 1, " Bug", "high", title="a"), Card("B", 1, "bug", ""), Card("C", 2)]
BOARDS = [
    Board(1, sla_minutes=60),
    Board(2, time_zone="Europe/Berlin"),
    Board(3, sla_minutes=5),
]
FIRST, SECOND = at().date(), at(day=1).date()


@pytest.fixture
def result(spark, tmp_path):
    def run_query(name, **tables):
        defaults = {"board_events": EVENTS, "cards": CARDS, "boards": BOARDS}
        return rows(QUERIES[name](spark, write_tables(tmp_path, **defaults | tables)))

    return run_query


def make_single_board_tables(*cycles):
    """Build tables with one card per (minutes, start) pair. A None duration leaves it open."""
    events = []
    for i, (minutes, start) in enumerate(cycles):
        events += cycle(f"C{i}", minutes or 0, start)[: 1 if minutes is None else 2]
    return {
        "board_events": events,
        "cards": [Card(f"C{n}") for n in range(len(cycles))],
    }


def test_rolling_forecast_uses_28_day_window(result):
    tables = make_single_board_tables((30, at()), (20, at(day=27)), (10, at(day=28)))
    assert result("rolling_cycle_forecast", **tables) == [
        (1, FIRST, 1, 30.0, 30.0, 30.0),
        (1, at(day=27).date(), 2, 20.0, 30.0, 30.0),
        (1, at(day=28).date(), 2, 10.0, 20.0, 20.0),
    ]


def test_backtest_requires_ten_cycles_in_previous_four_weeks(result):
    prior_cycles = [(minutes, at()) for minutes in range(1, 11)]
    tables = make_single_board_tables(
        *prior_cycles, (9, at(day=28)), (9.5, at(day=34)), (1, at(day=35))
    )
    assert result("forecast_backtest", **tables) == [
        (1, at(day=28), 10, 9.0, 2, 1, 50.0)
    ]


def test_delivery_delays_and_topic_partition_load(result):
    payload = done("A", "09:00").as_json()
    arrivals = [
        (0, "08:49", "A"),
        (0, "08:50", "B"),
        (1, "09:10", None),
        (1, "09:10:01", None),
    ]
    records = [
        (partition, offset, at(time), key, payload)
        for offset, (partition, time, key) in enumerate(arrivals)
    ]
    records.append((1, 9, at(day=1), "A", None))
    assert result("board_delivery_delays", topic_records=records) == [
        (1, 4, 1, 1, -10.0, 601 / 60)
    ]
    assert result("topic_partition_load", topic_records=records) == [
        (FIRST, 0, 2, 2 * len(payload), "A", 1, 50.0),
        (FIRST, 1, 2, 2 * len(payload), None, None, 50.0),
        (SECOND, 1, 1, 0, "A", 1, 100.0),
    ]


def test_sla_attainment_uses_unrounded_minutes(spark):
    cycles_df = make_df(
        [("A", 60.0), ("B", 60.004)], "card_id string, cycle_minutes double"
    )
    assert rows(summaries.sla_attainment(cycles_df, [60])) == [(60.0, 2, 1, 50.0)]
