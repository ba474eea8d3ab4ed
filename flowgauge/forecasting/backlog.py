"""Per-board forecasts that model each future day as a draw from recent days, including idle ones.

Spark aggregates the events to one row per board, with its backlog size and recent daily throughput.
Each board's forecast then comes from the distribution of a sum of draws from that small sample.
"""

from collections.abc import Iterator
from itertools import islice

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from flowgauge.functions.events import has_fields, latest_event_time
from flowgauge.functions.shipping import pickle_module_by_value
from flowgauge.functions.times import DAY, to_period_index
from flowgauge.functions.values import total
from flowgauge.operators.cycles import lifecycles
from flowgauge.operators.lookups import card_boards
from flowgauge.scale.sizes import spread_by

pickle_module_by_value(__name__)

CONFIDENCE_PERCENTS = (50, 85, 95)
HORIZON_DAYS = 365

# Binning to this many totals understates a probability by at most 1.1 percentage points a year.
_MAX_TOTALS = 2**15


def drain_forecast(
    events: DataFrame, cards: DataFrame, history_days: int = 28
) -> DataFrame:
    """Forecast the days needed to clear each board's backlog, at each confidence level.

    Boards without open cards are excluded. `HORIZON_DAYS + 1` means beyond the horizon, or never.
    """

    @F.pandas_udf("array<int>")
    def forecast(backlogs: pd.Series, histories: pd.Series) -> pd.Series:
        return pd.Series(list(map(days_to_drain, backlogs, histories)))

    return (
        _get_board_histories(events, cards, history_days)
        .where(F.col("open_cards") > 0)
        .withColumn("days", forecast("open_cards", "history"))
        .select(
            "board_id",
            "open_cards",
            "recent_completed",
            *_get_percentile_columns("days"),
        )
    )


def delivery_forecast(
    events: DataFrame, cards: DataFrame, days: int = 14, history_days: int = 28
) -> DataFrame:
    """Forecast each active board's minimum completions in `days` days, at each confidence level."""

    @F.pandas_udf("array<bigint>")
    def forecast(histories: pd.Series) -> pd.Series:
        return histories.map(lambda history: forecast_completed_cards(days, history))

    return (
        _get_board_histories(events, cards, history_days)
        .withColumn("cards", forecast("history"))
        .select("board_id", "recent_completed", *_get_percentile_columns("cards"))
    )


def days_to_drain(backlog: int, history: np.ndarray) -> list[int]:
    """Return the fewest daily draws from `history` that reach `backlog`, per confidence level."""
    days_needed = []
    if history.max() * HORIZON_DAYS >= backlog:
        for day, (_, unfinished_probs) in enumerate(
            islice(_iter_total_distributions(history, backlog), HORIZON_DAYS), 1
        ):
            drain_prob = 1 - unfinished_probs.sum()
            levels_met = sum(
                _meets_confidence(drain_prob, percent)
                for percent in CONFIDENCE_PERCENTS
            )
            days_needed += [day] * (levels_met - len(days_needed))
            if len(days_needed) == len(CONFIDENCE_PERCENTS):
                break
    return days_needed + [HORIZON_DAYS + 1] * (
        len(CONFIDENCE_PERCENTS) - len(days_needed)
    )


def forecast_completed_cards(days: int, history: np.ndarray) -> list[int]:
    """Return the largest total that `days` draws from `history` reach, per confidence level."""
    totals, probs = next(islice(_iter_total_distributions(history), days - 1, None))
    tail_probs = np.cumsum(probs[::-1])[::-1]
    return [
        int(totals[_meets_confidence(tail_probs, percent)].max())
        for percent in CONFIDENCE_PERCENTS
    ]


def _get_board_histories(
    events: DataFrame, cards: DataFrame, history_days: int
) -> DataFrame:
    """Return each board's `open_cards` and its `history` of first completions per recent full day.

    Boards with no open cards and no recent completions are excluded.
    """
    days_ago = to_period_index(latest_event_time(events), DAY) - to_period_index(
        "done_at", DAY
    )
    is_open = ~has_fields("days_ago")
    daily_completions = F.when(~is_open, F.col("count"))
    zero_padding = F.array_repeat(
        F.lit(0), (history_days - F.count(daily_completions)).cast("int")
    )
    return (
        lifecycles(events)
        .withColumn("days_ago", days_ago)
        .where(is_open | F.col("days_ago").between(1, history_days))
        .join(card_boards(cards), "card_id")
        .groupBy("board_id", "days_ago")
        .count()
        .transform(spread_by, "board_id")
        .groupBy("board_id")
        .agg(
            total(F.when(is_open, F.col("count"))).alias("open_cards"),
            total(daily_completions).alias("recent_completed"),
            F.sort_array(
                F.concat(F.collect_list(daily_completions), zero_padding)
            ).alias("history"),
        )
    )


def _get_percentile_columns(array_col: str) -> list[Column]:
    levels = enumerate(CONFIDENCE_PERCENTS)
    return [
        F.col(array_col)[index].alias(f"{array_col}_p{percent}")
        for index, percent in levels
    ]


def _meets_confidence(prob: np.ndarray | float, percent: int) -> np.ndarray | bool:
    return prob * 100 >= percent - 1e-9


def _iter_total_distributions(
    history: np.ndarray, upper_bound: float = np.inf
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield each day's possible cumulative totals below `upper_bound` and their probabilities.

    The distribution is stored sparsely, so the magnitude of the counts does not matter. Beyond
    `_MAX_TOTALS` distinct totals, adjacent ones with a combined probability under 1 / `_MAX_TOTALS`
    are merged into the next lower total.
    """
    counts, frequencies = np.unique(history, return_counts=True)
    totals, probs = np.zeros(1, np.int64), np.ones(1)
    while True:
        sums = np.add.outer(counts, totals).ravel()
        order = np.argsort(sums, kind="stable")[: np.count_nonzero(sums < upper_bound)]
        totals = sums[order]
        probs = np.outer(frequencies / len(history), probs).ravel()[order]
        bin_starts = np.flatnonzero(np.diff(totals, prepend=-1))
        if len(bin_starts) > _MAX_TOTALS:
            quantile_bins = np.floor(np.cumsum(probs) * _MAX_TOTALS)
            bin_starts = np.flatnonzero(np.diff(quantile_bins, prepend=-1))
        totals = totals[bin_starts]
        probs = np.add.reduceat(probs, bin_starts)
        yield totals, probs
