"""Forecast each team's daily completions as a level multiplied by weekly seasonality."""

from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from flowgauge.functions.times import DAY, epoch_day_to_date
from flowgauge.functions.values import total
from flowgauge.operators.teams import team_daily_throughput
from flowgauge.sources.files import materialize

# Prior strength, in completions per weekday, used to shrink each team's seasonality toward the
# global seasonality of all teams.
_PRIOR_COMPLETIONS = 60.0
# Outlier detection compares each day with the same weekday this many weeks before and after.
_NEARBY_WEEKS = 8


def forecast_throughput(
    events: DataFrame,
    cards: DataFrame,
    boards: DataFrame,
    cutoff: datetime,
    days: int = 14,
    half_life_days: float = 7.0,
    rhythm_half_life_days: float = 56.0,
) -> DataFrame:
    """Forecast completions per team for `days` days, using data before the UTC date of `cutoff`.

    Weights decay exponentially, faster for the level so that it tracks changes in team size.
    Idle days count too, but are never materialized, since one bad date can add centuries of rows.
    """
    today = int(cutoff.timestamp()) // DAY
    training_events = events.where(
        F.col("ts") < F.timestamp_seconds(F.lit(today * DAY))
    )
    daily = _cap_outliers(team_daily_throughput(training_events, cards, boards), today)
    half_lives = {"level": half_life_days, "rhythm": rhythm_half_life_days}
    weekday_totals = materialize(
        _compute_decayed_weekday_totals(daily, today, half_lives), "team-weekdays"
    )

    team_window = Window.partitionBy("team_id")
    mean = F.try_divide(F.sum("rhythm_completed"), F.sum("rhythm_days"))
    weekday_means = weekday_totals.groupBy("days_ahead").agg(mean.alias("weekday_mean"))
    global_seasonality = F.coalesce(
        F.try_divide("weekday_mean", weekday_totals.agg(mean).scalar()), F.lit(1.0)
    )
    team_mean = F.sum("rhythm_completed").over(team_window) / F.sum("rhythm_days").over(
        team_window
    )
    observed = F.col("rhythm_completed")
    baseline = team_mean * F.col("rhythm_days")
    seasonality = (observed + _PRIOR_COMPLETIONS * global_seasonality) / (
        baseline + _PRIOR_COMPLETIONS
    )
    level = F.try_divide(
        F.sum("level_completed").over(team_window),
        F.sum(F.col("level_days") * F.col("rhythm")).over(team_window),
    )
    forecast_days = F.sequence(
        today + F.col("days_ahead"), F.lit(today + days - 1), F.lit(7)
    )
    return (
        weekday_totals.join(F.broadcast(weekday_means), "days_ahead")
        .withColumn("rhythm", seasonality)
        .withColumn("predicted", F.coalesce(level * F.col("rhythm"), F.lit(0.0)))
        .withColumn("day", F.explode(F.when(F.col("days_ahead") < days, forecast_days)))
        .select(
            "team_id",
            epoch_day_to_date("day").alias("flow_date"),
            "past_completed",
            "predicted",
        )
    )


def _compute_decayed_weekday_totals(
    daily: DataFrame, today: int, half_lives: dict[str, float]
) -> DataFrame:
    """Compute exponentially decayed completion and day counts per team, weekday and half-life.

    Each weekday is identified by the `days_ahead` of its next occurrence.
    """
    age = today - F.col("day")
    days_ahead = F.col("days_ahead")
    past_weeks = F.floor((today + days_ahead - F.col("first_day")) / 7)

    def decayed_completions(half_life: float) -> Column:
        decayed = F.col("levelled") * F.pow(0.5, age / half_life)
        return F.array(*(total(F.when((age + n) % 7 == 0, decayed)) for n in range(7)))

    def decayed_days(half_life: float) -> Column:
        weekly_decay = 0.5 ** (7 / half_life)
        return (
            F.pow(0.5, (7 - days_ahead) / half_life)
            * (1 - F.pow(weekly_decay, past_weeks))
            / (1 - weekly_decay)
        )

    return (
        daily.groupBy("team_id", "first_day")
        .agg(
            F.sum("completed").alias("past_completed"),
            *(
                decayed_completions(half_life).alias(name)
                for name, half_life in half_lives.items()
            ),
        )
        .withColumn("days_ahead", F.explode(F.sequence(F.lit(0), F.lit(6))))
        .withColumns(
            {f"{name}_completed": F.col(name)[days_ahead] for name in half_lives}
        )
        .withColumns(
            {
                f"{name}_days": decayed_days(half_life)
                for name, half_life in half_lives.items()
            }
        )
        .drop(*half_lives)
    )


def _cap_outliers(daily: DataFrame, today: int) -> DataFrame:
    """Cap daily counts far above their weekday's median, because a bulk close will not recur.

    The cap is at most the weekday's second-highest count, which preserves most of a sustained rise.
    """
    completed = F.col("completed")
    day = F.col("day")
    radius_days = 7 * _NEARBY_WEEKS
    weekday_window = Window.partitionBy("team_id", F.pmod(day, F.lit(7))).orderBy(day)
    nearby_counts = F.collect_list(completed).over(
        weekday_window.rangeBetween(-radius_days, radius_days)
    )
    days_to_bounds = day - F.col("first_day"), today - 1 - day
    num_neighbors = sum(
        F.floor(F.least(distance, F.lit(radius_days)) / 7)
        for distance in days_to_bounds
    )

    def count_at_rank(rank: Column) -> Column:
        return F.coalesce(F.get("best_first", rank.cast("int")), F.lit(0))

    median = (
        count_at_rank(F.floor(num_neighbors / 2))
        + count_at_rank(F.ceil(num_neighbors / 2))
    ) / 2
    threshold = 2 * median + 4 * F.sqrt(median + 1)
    cap = F.least(threshold, count_at_rank(F.lit(1)))
    return (
        daily.withColumn("first_day", F.min(day).over(Window.partitionBy("team_id")))
        .withColumn("best_first", F.sort_array(nearby_counts, asc=False))
        .withColumn("levelled", F.when(completed > threshold, cap).otherwise(completed))
    )
