"""Control limits for cycle time: the mean plus three standard deviations, with outliers trimmed.

Trimming (sigma clipping) removes values above the limit and recomputes it until convergence.
Only the largest values are removed, so the remainder is always a prefix of the sorted values, and
running sums give the limit of every prefix in one pass. Removing values above the limit lowers it,
so trimming converges exactly at the largest value that is within its own prefix's limit.
Only counting the trimming steps requires a sequential scan (`walk`), which visits just the outliers.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from flowgauge.functions.times import MINUTE
from flowgauge.operators.cycles import timed_cycles
from flowgauge.operators.lookups import card_boards
from flowgauge.scale.joins import join_lookup
from flowgauge.scale.percentiles import duration_band
from flowgauge.scale.running import with_running_aggregates
from flowgauge.sources.files import ScratchTables, materialize

_SIGMA_MULTIPLIER = 3
_DECIMAL_TYPE = "decimal(19, 0)"


def control_limits(
    events: DataFrame, cards: DataFrame, chunk_size: int = 50_000
) -> DataFrame:
    """Compute each board's converged limit, trimmed mean, outlier count and trimming rounds.

    A task scans at most `chunk_size` distinct values of one board at a time. A board whose
    outliers span several chunks requires additional passes.
    """
    with ScratchTables() as scratch:
        prefixes = scratch.table(
            _compute_prefix_stats(timed_cycles(events, card_boards(cards))), "prefixes"
        )
        trim_state = scratch.table(
            _trim_outlier_chunk(_find_stable_limits(prefixes), prefixes, chunk_size),
            "walk",
        )
        while not trim_state.where(F.col("chunk").isNotNull()).isEmpty():
            trim_state = scratch.table(
                _trim_outlier_chunk(trim_state, prefixes, chunk_size), "walk"
            )
        steps = F.col("walk.steps").alias("rounds")
        columns = (
            "board_id",
            "cycles",
            "outliers",
            steps,
            "avg_minutes",
            "limit_minutes",
        )
        return materialize(trim_state.select(*columns), "limits")


def _find_stable_limits(prefixes: DataFrame) -> DataFrame:
    """Return each board's statistics at convergence and its initial `walk` state."""
    seconds = F.col("seconds")
    stable_value = F.when(seconds <= F.col("limit"), seconds)
    return prefixes.groupBy("board_id").agg(
        F.max("cycles").alias("cycles"),
        (F.max("cycles") - F.max_by("cycles", stable_value)).alias("outliers"),
        (F.max_by("mean", stable_value) / MINUTE).alias("avg_minutes"),
        (F.max_by("limit", stable_value) / MINUTE).alias("limit_minutes"),
        F.max(stable_value).alias("largest_kept"),
        F.max("position").alias("positions"),
        F.struct(F.lit(float("inf")).alias("limit"), F.lit(0).alias("steps")).alias(
            "walk"
        ),
        F.lit(0).alias("chunk"),
    )


def _compute_prefix_stats(cycles: DataFrame) -> DataFrame:
    """Compute the cumulative `cycles` count, `mean` and `limit` per board and distinct duration."""
    value = F.col("seconds").cast(_DECIMAL_TYPE)
    weight = F.sum("weight")
    moments = cycles.groupBy("board_id", "seconds").agg(
        F.lit(1).alias("one"),
        weight.alias("weight"),
        (weight * value).alias("first"),
        (weight * value * value).alias("second"),
    )
    running_columns = {
        "position": "one",
        "cycles": "weight",
        "sum": "first",
        "squares": "second",
    }
    sums = with_running_aggregates(
        moments,
        running_columns,
        keys=["board_id"],
        order=["seconds"],
        block=duration_band(),
    )

    # Centre the sums near the mean in exact decimal arithmetic to avoid losing precision.
    count = F.col("cycles")
    centre = F.expr("sum div cycles").cast(_DECIMAL_TYPE)
    centred_sum = (F.col("sum") - count * centre).cast("double")
    centred_squares = (
        F.col("squares") - centre * (2 * F.col("sum") - count * centre)
    ).cast("double")
    variance = F.when(
        count > 1, (centred_squares - centred_sum * centred_sum / count) / (count - 1)
    ).otherwise(0.0)
    mean = F.col("sum").cast("double") / count
    limit = mean + _SIGMA_MULTIPLIER * F.sqrt(F.greatest(variance, F.lit(0.0)))
    return sums.select(
        "board_id",
        "seconds",
        "position",
        "cycles",
        mean.alias("mean"),
        limit.alias("limit"),
    )


def _trim_outlier_chunk(
    trim_state: DataFrame, prefixes: DataFrame, chunk_size: int
) -> DataFrame:
    """Update each board's `walk` state with its `chunk` of outliers; set the next chunk, if any."""
    seconds = F.col("seconds")
    current_chunk = F.col("chunk")
    row_chunk = F.floor((F.col("positions") - F.col("position")) / chunk_size)
    progress = trim_state.select(
        "board_id", "largest_kept", "positions", "walk", "chunk"
    )
    pending_outliers = (
        join_lookup(prefixes, progress.where(current_chunk.isNotNull()), "board_id")
        .where((seconds > F.col("largest_kept")) & (seconds <= F.col("walk.limit")))
        .groupBy("board_id")
        .agg(
            F.collect_list(
                F.when(row_chunk == current_chunk, F.struct("seconds", "limit"))
            ).alias("values"),
            F.min(F.when(row_chunk > current_chunk, row_chunk)).alias("chunk"),
        )
    )
    updated_walk = F.aggregate(F.sort_array("values", asc=False), F.col("walk"), _trim)
    joined = trim_state.drop("chunk").join(pending_outliers, "board_id", "left")
    return joined.withColumn("walk", F.coalesce(updated_walk, "walk")).drop("values")


def _trim(walk: Column, outlier: Column) -> Column:
    """Count a step and lower the limit if `outlier` is untrimmed, and thus the current maximum."""
    next_state = F.struct(
        outlier["limit"].alias("limit"), (walk["steps"] + 1).alias("steps")
    )
    return F.when(outlier["seconds"] <= walk["limit"], next_state).otherwise(walk)
