"""Tests that sketch-based queries match exact results within their documented error bounds."""

import math
from bisect import bisect_left, bisect_right

import pytest

from flowgauge.plans import cycle_analysis, live, workflow
from flowgauge.plans.definitions import WITH_HISTORY, WITH_TOPIC, PERCENTILES
from tests.compare import rows, sql_rows


def test_monthly_percentiles_from_sketches_are_within_one_percent(spark, data_dir):
    exact_sql = f"""{WITH_HISTORY}
        SELECT if(grouping(team_id) = 1, 'all', 'team'), team_id, month, count(*), {PERCENTILES}
        FROM (SELECT *, date_trunc('month', day)::DATE AS month FROM board_cycles)
        JOIN boards USING (board_id) WHERE team_id IS NOT NULL GROUP BY month, ROLLUP (team_id)"""
    estimates = rows(cycle_analysis.cycle_percentile_rollup(spark, data_dir))
    for actual, expected in zip(estimates, sql_rows(exact_sql, data_dir), strict=True):
        assert actual[:4] == expected[:4]
        assert actual[4:] == pytest.approx(expected[4:], rel=0.01)


def test_active_card_estimates_are_within_three_percent(spark, data_dir):
    exact_sql = f"""{WITH_HISTORY},
        used AS (FROM events WHERE card_id IS NOT NULL AND ts IS NOT NULL)
        SELECT today, count(*) FILTER (day = today), count(DISTINCT card_id) FILTER (day = today),
               count(DISTINCT card_id) FILTER (day > today - 7), count(DISTINCT card_id)
        FROM (SELECT DISTINCT day AS today FROM used)
        JOIN used ON day BETWEEN today - 27 AND today GROUP BY today"""
    estimates = rows(workflow.active_cards_estimate(spark, data_dir))
    for actual, expected in zip(estimates, sql_rows(exact_sql, data_dir), strict=True):
        assert actual[:2] == expected[:2]
        assert actual[2:] == pytest.approx(expected[2:], rel=0.03)


def test_live_percentiles_are_observed_values_within_one_percent_rank_error(
    spark, data_dir
):
    exact_sql = f"""{WITH_TOPIC}
        SELECT day, list(minutes ORDER BY minutes) FROM cycles
        WHERE done_at BETWEEN created_at AND created_at + INTERVAL 7 DAY GROUP BY day"""
    estimates = rows(live.live_cycle_percentiles(spark, data_dir))
    for actual, (day, minutes) in zip(
        estimates, sql_rows(exact_sql, data_dir), strict=True
    ):
        attainment = 100 * bisect_right(minutes, 120) / len(minutes)
        assert actual[:3] == (day, len(minutes), pytest.approx(attainment))
        for percentile, value in zip((50, 85, 95), actual[3:]):
            rank = math.ceil(len(minutes) * percentile / 100)
            tolerance = len(minutes) / 100
            assert value in minutes
            count_below = bisect_left(minutes, value)
            count_at_or_below = bisect_right(minutes, value)
            assert count_below - tolerance < rank <= count_at_or_below + tolerance
