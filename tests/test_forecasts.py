"""Tests that compare forecasts with brute-force results and evaluate models on holdout data."""

import functools
import itertools
from collections import defaultdict
from datetime import timedelta

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from flowgauge.forecasting import card_models, team_throughput
from flowgauge.forecasting.backlog import forecast_completed_cards, days_to_drain
from flowgauge.forecasting.change_points import throughput_change_points
from flowgauge.forecasting.peers import peer_groups
from flowgauge.forecasting.regression import with_prediction
from flowgauge.forecasting.remaining import expectations
from flowgauge.operators.control_limits import control_limits
from flowgauge.plans import forecasts
from flowgauge.plans.definitions import WITH_HISTORY
from flowgauge.sources import tables
from tests.build import (
    Board,
    Card,
    at,
    make_boards_df,
    make_cards_df,
    created,
    cycle,
    done,
    history,
)
from tests.compare import assert_same_rows, rows, run_sql, sql_rows

CUTOFF = forecasts.TRAINING_CUTOFF


def join_actual_outcomes(predictions_df, data_dir) -> pd.DataFrame:
    """Join predictions to each card's actual cycle time (`minutes`) and minutes observed (`seen`)."""
    sql = f"""{WITH_HISTORY}
        SELECT predictions.*, (done - created) / 60 AS minutes,
               ((SELECT s FROM newest) - created) / 60 AS seen
        FROM predictions JOIN lifecycles USING (card_id)"""
    return run_sql(sql, data_dir, predictions=predictions_df.toArrow()).to_pandas()


class TestCardModels:
    def test_cycle_time_predictions_beat_constant_baseline_and_are_calibrated(
        self, spark, sample_dir
    ):
        cards = join_actual_outcomes(
            forecasts.predict_cycle_time(spark, sample_dir), sample_dir
        )
        assert cards.eval("0 <= median_minutes <= p85_minutes < inf").all()
        completed = cards[cards.minutes > 0]
        log_actual = np.log1p(completed.minutes)
        log_mae = (np.log1p(completed.median_minutes) - log_actual).abs().mean()
        assert log_mae <= 0.9 * (log_actual - log_actual.median()).abs().mean()
        assert 0.75 <= (completed.minutes <= completed.p85_minutes).mean() <= 0.95

    def test_breach_probabilities_meet_auc_threshold_and_are_calibrated(
        self, spark, sample_dir
    ):
        cards = join_actual_outcomes(
            forecasts.predict_sla_breach(spark, sample_dir), sample_dir
        )
        assert cards.breach_probability.between(0, 1).all()
        sla_elapsed_cards = cards[cards.seen > cards.sla_minutes]
        breached = ~(sla_elapsed_cards.minutes <= sla_elapsed_cards.sla_minutes)
        mean_rank = sla_elapsed_cards.breach_probability.rank()[breached].mean()
        roc_auc = (mean_rank - (breached.sum() + 1) / 2) / (~breached).sum()
        assert roc_auc >= 0.65
        assert sla_elapsed_cards.breach_probability.mean() == pytest.approx(
            breached.mean(), abs=0.1
        )

    def test_returns_default_predictions_without_training_data(self, spark):
        inputs = (
            history(created("A", CUTOFF)),
            make_cards_df("A"),
            make_boards_df(Board(sla_minutes=5.0)),
        )
        assert rows(card_models.predict_cycle_times(*inputs, CUTOFF)) == [
            ("A", CUTOFF, 0.0, 0.0)
        ]
        assert rows(card_models.predict_sla_breaches(*inputs, CUTOFF)) == [
            ("A", CUTOFF, 5.0, 0.5)
        ]


@pytest.mark.parametrize(
    "model",
    [
        card_models.predict_cycle_times,
        card_models.predict_sla_breaches,
        team_throughput.forecast_throughput,
    ],
)
def test_models_have_no_data_leakage_from_after_cutoff(spark, unruly_dir, model):
    events_df, *lookup_dfs = tables.read_events_cards_boards(spark, unruly_dir)
    censored_df = events_df.where(
        (F.col("ts") < CUTOFF) | (F.col("event_type") == "card_created")
    )
    expected = model(censored_df, *lookup_dfs, CUTOFF).toArrow()
    assert expected.num_rows == expected.drop_null().num_rows > 0
    assert_same_rows(model(events_df, *lookup_dfs, CUTOFF), expected)


def test_team_throughput_forecast_beats_recent_mean_baseline(spark, sample_dir):
    sql = f"""{WITH_HISTORY},
        finished AS (FROM completions JOIN cards USING (card_id) JOIN boards USING (board_id))
        SELECT team_id, flow_date, past_completed, predicted,
               count(*) FILTER (day = flow_date) AS actual,
               count(*) FILTER (day < DATE '{CUTOFF.date()}') AS earlier,
               count(*) FILTER (DATE '{CUTOFF.date()}' - day BETWEEN 1 AND 28) / 28 AS recent_mean
        FROM forecast JOIN finished USING (team_id) GROUP BY ALL"""
    forecast = forecasts.forecast_throughput(spark, sample_dir).toArrow()
    results = run_sql(sql, sample_dir, forecast=forecast).to_pandas()
    assert (results.groupby("team_id").size() == 14).all()
    assert (results.past_completed == results.earlier).all() and (
        results.predicted >= 0
    ).all()
    squared_error = ((results.predicted - results.actual) ** 2).sum()
    assert squared_error <= 0.8 * ((results.recent_mean - results.actual) ** 2).sum()


def test_team_forecast_is_robust_to_bulk_close(spark):
    baseline_events = [done("A", at(day=day)) for day in range(56) for _ in range(10)]
    events_df = history(*baseline_events, *[done("A", at(day=50))] * 5000)
    lookup_dfs = make_cards_df("A"), make_boards_df(Board())
    forecast_df = team_throughput.forecast_throughput(
        events_df, *lookup_dfs, cutoff=at(day=56)
    )
    assert (
        rows(forecast_df, "past_completed", "predicted")
        == [(5560, pytest.approx(10, abs=3))] * 14
    )


def test_team_forecast_learns_weekly_seasonality_from_full_history(spark):
    monday_events = [
        done("A", at(day=day)) for day in range(4, 100, 7) for _ in range(200)
    ]
    recent_events = [done("A", at(day=day)) for day in range(100, 160)]
    lookup_dfs = make_cards_df("A"), make_boards_df(Board())
    events_df = history(*monday_events, *recent_events)
    forecast_df = team_throughput.forecast_throughput(
        events_df, *lookup_dfs, cutoff=at(day=160)
    )
    by_weekday = {
        day.weekday(): count
        for day, count in rows(forecast_df, "flow_date", "predicted")
    }
    assert by_weekday[0] > 2 * by_weekday[1]


def test_regression_fits_every_category_and_shrinks_rare_categories(spark):
    category = F.when(F.col("id") > 0, F.col("id") % 400).otherwise(-1)
    cards_df = spark.range(200_000).select(
        category.alias("kind"), F.pmod(category, F.lit(2.0)).alias("value")
    )
    predictions = dict(
        rows(
            with_prediction(cards_df, "value", ["kind"]).distinct(),
            "kind",
            "prediction",
        )
    )
    assert 0.5 < predictions.pop(-1) < 0.6
    assert predictions == pytest.approx(
        {category: category % 2 for category in range(400)}, abs=0.05
    )


class TestBacklog:
    LEVELS = [level - 1e-11 for level in (0.5, 0.85, 0.95)]

    @staticmethod
    def boards(data_dir):
        """Yield each board's ID, backlog size and daily completions for the last 28 full days."""
        sql = f"""{WITH_HISTORY},
            finished AS (
                SELECT card_id, (SELECT ts::DATE FROM newest) - min(day) AS days_ago
                FROM completions GROUP BY card_id
            )
            SELECT board_id, count(*) FILTER (days_ago IS NULL), list(days_ago)
            FROM lifecycles FULL JOIN finished USING (card_id) JOIN cards USING (card_id)
            GROUP BY board_id"""
        for board_id, backlog, days_ago in sql_rows(sql, data_dir):
            yield board_id, backlog, [days_ago.count(day) for day in range(1, 29)]

    def by_convolution(self, backlog, daily_counts):
        daily_pmf = np.bincount(daily_counts) / len(daily_counts)
        total_pmf = np.ones(1)
        drain_probs = []
        for _ in range(365):
            total_pmf = np.convolve(total_pmf, daily_pmf)[:backlog]
            drain_probs.append(1 - total_pmf.sum())
        return [1 + sum(prob < level for prob in drain_probs) for level in self.LEVELS]

    def in_two_weeks(self, daily_counts):
        total_pmf = functools.reduce(
            np.convolve, [np.bincount(daily_counts) / len(daily_counts)] * 14
        )
        candidate_totals = range(len(total_pmf))
        return [
            max(n for n in candidate_totals if total_pmf[n:].sum() >= level)
            for level in self.LEVELS
        ]

    def test_days_to_drain_matches_convolution_of_daily_throughput(
        self, spark, data_dir
    ):
        assert rows(forecasts.backlog_drain_forecast(spark, data_dir)) == [
            (
                board_id,
                backlog,
                sum(daily_counts),
                *self.by_convolution(backlog, daily_counts),
            )
            for board_id, backlog, daily_counts in self.boards(data_dir)
            if backlog
        ]

    def test_delivery_forecast_matches_convolution_of_daily_throughput(
        self, spark, data_dir
    ):
        assert rows(forecasts.delivery_forecast(spark, data_dir)) == [
            (board_id, sum(daily_counts), *self.in_two_weeks(daily_counts))
            for board_id, backlog, daily_counts in self.boards(data_dir)
            if backlog or any(daily_counts)
        ]

    def test_delivery_forecast_scales_linearly_with_throughput(self):
        daily_counts = np.array([0, 0, 1, 2, 3, 5, 9])
        expected = [count * 10**6 for count in self.in_two_weeks(daily_counts)]
        assert forecast_completed_cards(14, daily_counts * 10**6) == pytest.approx(
            expected, rel=1e-3
        )

    def test_delivery_forecast_is_monotonic_in_daily_throughput(self):
        peaks = 99, 10_000, 10_001, 10**6, 10**12
        predictions = np.array(
            [
                forecast_completed_cards(14, np.array([99] * 27 + [peak]))
                for peak in peaks
            ]
        )
        assert (
            predictions.min() == 14 * 99 and (np.diff(predictions, axis=0) >= 0).all()
        )

    def test_binning_error_is_small_and_conservative(self):
        daily_counts = np.random.default_rng(1).integers(0, 20_000, 28)
        total_pmf = np.fft.irfft(
            np.fft.rfft(np.bincount(daily_counts) / 28, 2**19) ** 14
        )
        exact_counts = [
            (np.cumsum(total_pmf[::-1]) >= level).sum() - 1 for level in self.LEVELS
        ]
        assert all(
            0 <= expected - actual < 200
            for expected, actual in zip(
                exact_counts, forecast_completed_cards(14, daily_counts)
            )
        )

    def test_days_to_drain_is_stable_across_nearby_backlog_sizes(self):
        daily_counts = np.array([0] * 14 + [10_001] * 14)
        for backlog in 50_000, 50_001, 50_005:
            assert days_to_drain(backlog, daily_counts) == self.by_convolution(
                5, daily_counts // 10_001
            )

    def test_backlog_never_drains_with_zero_throughput(self):
        assert days_to_drain(1, np.zeros(28, dtype=int)) == [366, 366, 366]

    def test_days_to_drain_is_scale_invariant(self):
        daily_counts = np.array([0, 0, 1, 2, 3, 5, 9])
        assert days_to_drain(
            60 * 10**6, daily_counts * 10**6
        ) == self.by_convolution(60, daily_counts)


def test_remaining_times_satisfy_markov_chain_equations(spark, data_dir):
    sql = f"""{WITH_HISTORY},
        stays AS (
            FROM ordered WHERE to_status IS DISTINCT FROM previous_status
            QUALIFY n <= min(n) FILTER (to_status = 'done') OVER (PARTITION BY card_id)
        )
        SELECT board_id, to_status, lead(to_status) OVER w AS target, (lead(s) OVER w - s) / 60
        FROM stays JOIN cards USING (card_id)
        WINDOW w AS (PARTITION BY card_id ORDER BY n) QUALIFY target IS NOT NULL"""
    transitions = defaultdict(list)
    for board_id, from_status, to_status, minutes in sql_rows(sql, data_dir):
        transitions[board_id, from_status].append((to_status, minutes))
    actual = {
        row[:2]: row[2:]
        for row in rows(forecasts.remaining_time_by_status(spark, data_dir))
    }
    assert actual.keys() == transitions.keys()
    for (board_id, from_status), outgoing in transitions.items():
        next_state_values = np.array(
            [actual.get((board_id, to_status), (0, 0, 0)) for to_status, _ in outgoing]
        )
        minutes = (
            np.mean([minutes for _, minutes in outgoing])
            + next_state_values[:, 1].mean()
        )
        steps = 1 + next_state_values[:, 2].mean()
        assert actual[board_id, from_status] == pytest.approx(
            (len(outgoing), minutes, steps)
        )


def test_remaining_times_handle_high_cardinality_statuses():
    paths = [("todo", f"typo {n}", "done") for n in range(50_000)]
    transitions = [
        {
            "board_id": 1,
            "status": from_status,
            "to_status": to_status,
            "moves": 1,
            "minutes": 5.0,
        }
        for path in paths
        for from_status, to_status in itertools.pairwise(path)
    ]
    actual = (
        expectations(pd.DataFrame(transitions))
        .drop(columns="board_id")
        .iloc[0]
        .to_dict()
    )
    expected = {
        "status": "todo",
        "moves": 50_000,
        "expected_minutes": 10,
        "expected_moves": 2,
    }
    assert actual == pytest.approx(expected)


class TestPeerGroups:
    @staticmethod
    def boards(*profiles):
        """Build event and card DataFrames from one (cycle count, cycle minutes) pair per board."""
        cards = [
            Card(f"{board_id}-{n}", board_id)
            for board_id, (count, _) in enumerate(profiles)
            for n in range(count)
        ]
        events = (
            event
            for card in cards
            for event in cycle(card.card_id, profiles[card.board_id][1])
        )
        return history(*events), make_cards_df(*cards)

    @staticmethod
    def scatter(points, labels):
        clusters = (points[np.equal(labels, label)] for label in set(labels))
        return sum(
            ((cluster - cluster.mean(axis=0)) ** 2).sum() for cluster in clusters
        )

    def test_clustering_is_close_to_brute_force_optimum(self, spark):
        profiles = [
            (20, 5),
            (22, 9),
            (60, 7),
            (25, 300),
            (90, 40),
            (200, 900),
            (41, 45),
            (19, 1),
        ]
        clustered = np.array(rows(peer_groups(*self.boards(*profiles))))
        assert clustered[:, 1:4].tolist() == [
            [count, minutes, minutes] for count, minutes in profiles[:-1]
        ]
        log_features = np.log1p(clustered[:, 1:4])
        points = (log_features - log_features.mean(axis=0)) / log_features.std(axis=0)
        assignments = itertools.product([0], *[range(4)] * (len(points) - 1))
        min_inertia = min(self.scatter(points, labels) for labels in assignments)
        assert set(clustered[:, 4]) == {0, 1, 2, 3}
        assert self.scatter(points, clustered[:, 4]) <= 1.25 * min_inertia

    def test_identical_boards_share_a_cluster(self, spark):
        clustered = rows(peer_groups(*self.boards((20, 5), (20, 5), (20, 50))))
        first_label, second_label, third_label = (row[-1] for row in clustered)
        assert first_label == second_label != third_label


def test_change_points_detect_sustained_shifts_and_ignore_weekends_and_spikes(spark):
    rng = np.random.default_rng(5)
    daily_rates = {
        1: lambda day: 10 if day < 42 else 25,
        2: lambda day: 150 if day == 28 else 15,
        3: lambda day: 30 if day < 21 else 12 + 3000 * (day == 60),
    }
    events = [
        done(f"T{team_id}", at("12:00", day))
        for team_id, rate in daily_rates.items()
        for day in range(85)
        for _ in range(rng.poisson(rate(day) * (0.2 if day % 7 in (2, 3) else 1)))
    ]
    cards_df = make_cards_df(*(Card(f"T{team_id}", team_id) for team_id in daily_rates))
    boards_df = make_boards_df(*(Board(team_id, team_id) for team_id in daily_rates))
    change_points_df = throughput_change_points(history(*events), cards_df, boards_df)
    increase, decrease = rows(
        change_points_df, "team_id", "direction", "is_latest", "change_date"
    )
    assert increase[:3] == (1, "up", True) and abs(
        increase[3] - at(day=42).date()
    ) <= timedelta(days=2)
    assert decrease[:3] == (3, "down", True) and abs(
        decrease[3] - at(day=21).date()
    ) <= timedelta(days=2)


@pytest.mark.parametrize("chunk_size", [2, 1000])
def test_control_limits_match_iterative_outlier_trimming(spark, chunk_size):
    inliers = minutes = np.array(
        [*range(10, 50), 200, 900, 905, 5000, 30_000, 200_000], dtype=float
    )
    iterations = 0
    while inliers.max() > (upper_limit := inliers.mean() + 3 * inliers.std(ddof=1)):
        inliers = inliers[inliers <= upper_limit]
        iterations = iterations + 1
    card_ids = [f"C{i}" for i in range(len(minutes))]
    events_df = history(*itertools.chain.from_iterable(map(cycle, card_ids, minutes)))
    [actual] = rows(control_limits(events_df, make_cards_df(*card_ids), chunk_size))
    outlier_count = len(minutes) - len(inliers)
    assert actual == pytest.approx(
        (1, len(minutes), outlier_count, iterations, inliers.mean(), upper_limit)
    )
