"""Predictions for new cards, using features known at creation time.

Both models build on one regression of log cycle time on the card's kind, priority, size, local
hour of the week and board. Events at or after the cutoff are excluded from training.
"""

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from flowgauge.forecasting.regression import fit_logistic_regression, with_prediction
from flowgauge.functions.events import has_fields
from flowgauge.functions.times import minutes_between
from flowgauge.functions.values import indicator, label, total
from flowgauge.functions.zones import hour_of_week
from flowgauge.operators.cycles import lifecycles
from flowgauge.operators.lookups import with_board_settings
from flowgauge.scale.joins import join_lookup
from flowgauge.scale.running import so_far
from flowgauge.sources.files import materialize, staged

_CATEGORICAL_FEATURES = (
    "kind",
    "priority",
    "size_points",
    "working_day_hour",
    "part_of_week",
)
# Shrink each board's bias as if it had this many extra cards with a residual of zero.
_PRIOR_CARDS = 4
_INFINITE_MINUTES = 1e12


def predict_cycle_times(
    events: DataFrame, cards: DataFrame, boards: DataFrame, cutoff: datetime
) -> DataFrame:
    """Predict the median and p85 cycle time of each card created at or after `cutoff`.

    Each is the regression estimate shifted by the matching percentile of the training residuals.
    """
    estimates = _estimate_cycle_times(events, cards, boards, cutoff)
    residual_histogram = (
        estimates.where(has_fields("log_minutes"))
        .groupBy(
            (F.rint((F.col("log_minutes") - F.col("estimate")) * 100) / 100).alias(
                "error"
            )
        )
        .count()
        .withColumn("at_or_below", F.sum("count").over(so_far("error")))
        .withColumn(
            "above", F.sum("count").over(so_far(F.desc("error"))) - F.col("count")
        )
    )

    def predict_percentile(percent: int) -> Column:
        reaches_percentile = (
            F.col("at_or_below") * (100 - percent) >= F.col("above") * percent
        )
        shift = residual_histogram.agg(
            F.coalesce(F.min(F.when(reaches_percentile, F.col("error"))), F.lit(0.0))
        )
        return F.expm1(F.greatest(F.col("estimate") + shift.scalar(), F.lit(0.0)))

    return estimates.where(F.col("created_at") >= cutoff).select(
        "card_id",
        "created_at",
        predict_percentile(50).alias("median_minutes"),
        predict_percentile(85).alias("p85_minutes"),
    )


def predict_sla_breaches(
    events: DataFrame, cards: DataFrame, boards: DataFrame, cutoff: datetime
) -> DataFrame:
    """Predict the probability that a card created at or after `cutoff` breaches its board's SLA.

    A logistic regression compares the estimated cycle time with the SLA target. It is trained on
    all cards whose deadline had passed at the cutoff, including those that were never completed.
    """
    sla_minutes = F.col("sla_minutes")
    log_sla = F.log1p(F.least(sla_minutes, F.lit(_INFINITE_MINUTES)))
    cards_with_sla = _estimate_cycle_times(events, cards, boards, cutoff).where(
        sla_minutes > 0
    )
    breach_prob = fit_logistic_regression(
        cards_with_sla.where(
            minutes_between("created_at", F.lit(cutoff)) > sla_minutes
        ),
        outcome=~has_fields("done_at")
        | (minutes_between("created_at", "done_at") > sla_minutes),
        features=[F.col("estimate") - log_sla, log_sla],
    )
    new_cards = cards_with_sla.where(F.col("created_at") >= cutoff)
    return new_cards.select(
        "card_id", "created_at", sla_minutes, breach_prob.alias("breach_probability")
    )


def _estimate_cycle_times(
    events: DataFrame, cards: DataFrame, boards: DataFrame, cutoff: datetime
) -> DataFrame:
    """Add an `estimate` of `log_minutes` to every created card; only completed ones are labelled."""
    with staged(
        _build_card_features(events, cards, boards, cutoff), "card-traits"
    ) as card_features:
        scored = with_prediction(
            card_features, "log_minutes", _CATEGORICAL_FEATURES
        ).drop(*_CATEGORICAL_FEATURES)
        return _correct_board_bias(materialize(scored, "scored-cards"))


def _build_card_features(
    events: DataFrame, cards: DataFrame, boards: DataFrame, cutoff: datetime
) -> DataFrame:
    """Build features for every created card, with a label if it was completed before `cutoff`."""
    hour = F.col("hour")
    observed_done_at = F.when(F.col("done_at") < cutoff, F.col("done_at"))
    cycle_minutes = minutes_between("created_at", observed_done_at)
    attributes = cards.select("card_id", "board_id", "kind", "priority", "size_points")
    return (
        lifecycles(events)
        .where(has_fields("created_at"))
        .join(
            with_board_settings(attributes, boards, "time_zone", "sla_minutes"),
            "card_id",
        )
        .withColumn("hour", hour_of_week("created_at", "time_zone"))
        .select(
            "card_id",
            "board_id",
            "sla_minutes",
            "created_at",
            observed_done_at.alias("done_at"),
            F.when(cycle_minutes > 0, F.log1p(cycle_minutes)).alias("log_minutes"),
            label("kind").alias("kind"),
            label("priority").alias("priority"),
            "size_points",
            F.when(hour < 5 * 24, hour % 24).alias("working_day_hour"),
            F.floor(hour / 6).alias("part_of_week"),
        )
    )


def _correct_board_bias(scored: DataFrame) -> DataFrame:
    """Adjust each prediction by its board's smoothed leave-one-out mean residual.

    Excluding the card's own residual keeps training errors representative of those on new cards.
    """
    residual = F.col("log_minutes") - F.col("prediction")
    board_residuals = scored.groupBy("board_id").agg(
        total(residual).alias("board_error"), F.count(residual).alias("board_cards")
    )
    other_residual_sum = F.col("board_error") - F.coalesce(residual, F.lit(0.0))
    other_card_count = F.col("board_cards") - indicator(has_fields("log_minutes"))
    return (
        join_lookup(scored, materialize(board_residuals, "board-speeds"), "board_id")
        .withColumn(
            "estimate",
            F.col("prediction")
            + other_residual_sum / (other_card_count + _PRIOR_CARDS),
        )
        .drop("prediction", "board_error", "board_cards")
    )
