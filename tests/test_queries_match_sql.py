"""Tests that compare catalog queries with their reference SQL."""

import inspect

import pytest

from flowgauge.plans.catalog import QUERIES
from tests import unruly
from tests.build import Card, as_records, at, created, done, moved, write_tables
from tests.compare import assert_same_rows, run_sql

SQL_STATEMENTS = {
    name: statement
    for name, query in QUERIES.items()
    if (statement := getattr(inspect.getmodule(query), f"{name.upper()}_SQL", None))
}
ORDERED_QUERIES = {"aging_wip", "top_slowest", "wip_timeline"}


def assert_query_matches_sql(spark, name, data_dir):
    expected = run_sql(SQL_STATEMENTS[name], data_dir)
    assert_same_rows(
        QUERIES[name](spark, data_dir), expected, ordered=name in ORDERED_QUERIES
    )


@pytest.mark.parametrize("name", SQL_STATEMENTS)
def test_matches_sql_on_sample_data(spark, sample_dir, name):
    assert_query_matches_sql(spark, name, sample_dir)


@pytest.mark.usefixtures("nothing_is_small")
@pytest.mark.parametrize("name", SQL_STATEMENTS)
def test_matches_sql_on_dirty_data_with_large_table_plans(spark, unruly_dir, name):
    assert_query_matches_sql(spark, name, unruly_dir)


@pytest.fixture(scope="module")
def placeholder_dir(tmp_path_factory):
    return write_tables(
        tmp_path_factory.mktemp("placeholder"), **unruly.generate_tables_with_hot_key()
    )


@pytest.mark.parametrize(
    "name",
    [
        "cycle_time_by_load",
        "cycle_time_control_limits",
        "cycle_time_summary",
        "cycle_time_trend",
        "rolling_cycle_forecast",
    ],
)
def test_statistics_match_sql_for_hot_key_with_million_cycles(
    spark, placeholder_dir, name
):
    assert_query_matches_sql(spark, name, placeholder_dir)


@pytest.mark.parametrize("name", QUERIES)
def test_handles_empty_tables(spark, empty_dir, name):
    if name in SQL_STATEMENTS:
        assert_query_matches_sql(spark, name, empty_dir)
    else:
        assert QUERIES[name](spark, empty_dir).collect() == []


@pytest.fixture(scope="module")
def ancient_dir(tmp_path_factory):
    """Write test tables whose topic events all predate the Unix epoch."""
    timestamps = [at(f"09:{minute:02}:00.5", day=-20_500) for minute in range(12)]
    events = [
        created("A", timestamps[0]),
        *(moved("A", ts) for ts in timestamps),
        done("A", timestamps[-1]),
    ]
    events += [
        moved("B", at(day=-20_499)),
        done("B", at(day=-20_499)),
        done("B", at(day=-40_000)),
    ]
    data_dir = tmp_path_factory.mktemp("ancient")
    records = [(*record[:2], at(day=100), *record[3:]) for record in as_records(events)]
    return write_tables(data_dir, topic_records=records, cards=[Card("A"), Card("B")])


@pytest.mark.parametrize("name", [name for name in QUERIES if name.startswith("live_")])
def test_streaming_jobs_retain_pre_epoch_events(spark, ancient_dir, name):
    if name in SQL_STATEMENTS:
        assert_query_matches_sql(spark, name, ancient_dir)
    else:
        assert QUERIES[name](spark, ancient_dir).count() == 1
