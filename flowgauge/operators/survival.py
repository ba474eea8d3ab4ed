"""Kaplan-Meier estimates of the probability that a card remains open.

Cycle times cover only completed cards, which biases them towards short durations. Here open cards
are included as right-censored observations, from their creation to the latest event in the log.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from flowgauge.functions.events import has_fields, latest_event_time
from flowgauge.functions.times import DAY, HOUR, seconds_between
from flowgauge.operators.cycles import valid_lifecycles
from flowgauge.operators.lookups import card_boards
from flowgauge.scale.joins import join_lookup
from flowgauge.scale.percentiles import duration_band
from flowgauge.scale.running import with_running_aggregates, so_far
from flowgauge.sources.files import ScratchTables, materialize

# Sum hazards as decimals so that an interval without completions contributes exactly zero.
_DECIMAL_TYPE = "decimal(18, 16)"
_ROUNDING_DIGITS = 12
# Hazard used when every at-risk card completes; gives a probability of 1 in double precision.
_MAX_HAZARD = 40.0


def completion_survival(events: DataFrame) -> DataFrame:
    """Estimate the probability that a card is still open after each age, in whole hours."""
    age_groups = _compute_card_ages(events, HOUR).groupBy(
        F.col("age").alias("age_hours")
    )
    conditional_survival = 1 - F.col("completed") / F.col("at_risk")
    return (
        age_groups.agg(F.count("*").alias("at_risk"), *_outcome_aggregates())
        .withColumn("at_risk", F.sum("at_risk").over(so_far(F.desc("age_hours"))))
        .withColumn(
            "survival", F.product(conditional_survival).over(so_far("age_hours"))
        )
    )


def predict_open_card_completion(
    events: DataFrame, cards: DataFrame, days: int = 7
) -> DataFrame:
    """Estimate each open card's probability of completion within the next `days` days.

    The estimate uses the `comparable_cards` on the same board that reached the card's age, in
    seconds, and counts only completions at a greater age. A card older than every completed card on
    its board gets 0, which makes it a candidate for closing.
    """
    ages = (
        _compute_card_ages(events, 1)
        .withColumnRenamed("age", "seconds")
        .join(card_boards(cards), "card_id")
    )
    join_keys = ["board_id", "seconds"]
    age_days = F.floor(F.col("seconds") / DAY).alias("age_days")
    with ScratchTables() as scratch:
        ages = scratch.table(ages, "card-ages")
        probabilities = _compute_completion_probabilities(ages, days * DAY)
        predictions = join_lookup(
            ages.where(~F.col("finished")), probabilities, join_keys
        )
        columns = (
            "card_id",
            "board_id",
            age_days,
            "comparable_cards",
            "finish_probability",
        )
        return materialize(predictions.select(*columns), "outlooks")


def _compute_completion_probabilities(ages: DataFrame, horizon: int) -> DataFrame:
    """Compute the completion probability within `horizon` seconds, per board and open card age."""
    seconds = F.col("seconds")
    completed = F.col("completed")
    at_risk = F.col("at_risk")
    horizon_ages = ages.where(~F.col("finished")).withColumn(
        "seconds", seconds + horizon
    )
    is_horizon = F.bool_or(~has_fields("card_id")).alias("is_horizon")
    hazard = F.coalesce(-F.log1p(-F.try_divide(completed, at_risk)), F.lit(_MAX_HAZARD))
    life_table = (
        ages.unionByName(
            horizon_ages.select("board_id", "seconds"), allowMissingColumns=True
        )
        .groupBy("board_id", "seconds")
        .agg(F.count("card_id").alias("cards"), is_horizon, *_outcome_aggregates())
    )
    window_kwargs = {
        "keys": ["board_id"],
        "order": ["seconds"],
        "block": duration_band(),
    }
    hazards = (
        with_running_aggregates(
            life_table,
            {"passed": "cards"},
            overall={"all_cards": "cards"},
            **window_kwargs
        )
        .withColumn("at_risk", F.col("all_cards") - F.col("passed") + F.col("cards"))
        .withColumn(
            "hazard", F.when(completed > 0, hazard).otherwise(0).cast(_DECIMAL_TYPE)
        )
    )
    cumulative_hazards = with_running_aggregates(
        hazards, {"total_hazard": "hazard"}, **window_kwargs
    )

    def build_endpoint(age: Column, sign: int) -> Column:
        return F.struct(
            age.alias("age"), (sign * F.col("total_hazard")).alias("hazard")
        )

    interval_start = F.when(F.col("still_open") > 0, build_endpoint(seconds, -1))
    interval_end = F.when(F.col("is_horizon"), build_endpoint(seconds - horizon, 1))
    return (
        cumulative_hazards.select(
            "board_id",
            at_risk,
            F.inline(F.array_compact(F.array(interval_start, interval_end))),
        )
        .groupBy("board_id", F.col("age").alias("seconds"))
        .agg(
            F.max(at_risk).alias("comparable_cards"),
            F.round(1 - F.exp(-F.sum("hazard")), _ROUNDING_DIGITS).alias(
                "finish_probability"
            ),
        )
    )


def _compute_card_ages(events: DataFrame, unit_seconds: int) -> DataFrame:
    """Return each card's `finished` flag and its `age` in whole units of `unit_seconds`.

    Age is measured at completion, or at the latest event in the log for open cards.
    """
    observed_until = F.coalesce(F.col("done_at"), latest_event_time(events))
    age = F.floor(seconds_between("created_at", observed_until) / unit_seconds)
    cards = valid_lifecycles(events)
    return cards.select(
        "card_id", has_fields("done_at").alias("finished"), age.alias("age")
    )


def _outcome_aggregates() -> list[Column]:
    """Return aggregates that count completed and still open (censored) cards at each age."""
    finished = F.col("finished")
    return [
        F.count_if(finished).alias("completed"),
        F.count_if(~finished).alias("still_open"),
    ]
