"""Forecasts and models. Their tests check accuracy on held-out data or against brute force."""

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession

from flowgauge.forecasting import (
    backlog,
    card_models,
    change_points,
    peers,
    remaining,
    team_throughput,
)
from flowgauge.sources import tables

TRAINING_CUTOFF = datetime(2026, 3, 5, tzinfo=UTC)


def backlog_drain_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast the days needed to clear each board's backlog at 50%, 85% and 95% confidence."""
    return backlog.drain_forecast(*tables.read_events_and_cards(spark, data_dir))


def delivery_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast each board's completions over the next two weeks at three confidence levels."""
    return backlog.delivery_forecast(*tables.read_events_and_cards(spark, data_dir))


def remaining_time_by_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the remaining time and transitions until completion, per board and status."""
    return remaining.remaining_time(*tables.read_events_and_cards(spark, data_dir))


def throughput_change_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect the dates of sustained shifts in each team's throughput."""
    return change_points.throughput_change_points(
        *tables.read_events_cards_boards(spark, data_dir)
    )


def cluster_boards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster boards into four groups by volume and speed for peer comparison."""
    return peers.peer_groups(*tables.read_events_and_cards(spark, data_dir))


def predict_cycle_time(
    spark: SparkSession, data_dir: str, cutoff: datetime = TRAINING_CUTOFF
) -> DataFrame:
    """Predict the typical and p85 cycle time for each new card."""
    return card_models.predict_cycle_times(
        *tables.read_events_cards_boards(spark, data_dir), cutoff
    )


def predict_sla_breach(
    spark: SparkSession, data_dir: str, cutoff: datetime = TRAINING_CUTOFF
) -> DataFrame:
    """Predict the probability that each new card breaches its board's SLA target."""
    return card_models.predict_sla_breaches(
        *tables.read_events_cards_boards(spark, data_dir), cutoff
    )


def forecast_throughput(
    spark: SparkSession, data_dir: str, cutoff: datetime = TRAINING_CUTOFF
) -> DataFrame:
    """Forecast each team's daily completions for the next two weeks."""
    return team_throughput.forecast_throughput(
        *tables.read_events_cards_boards(spark, data_dir), cutoff
    )
