"""Cycle time analysis: distributions, trends, drivers and percentile forecasts."""

from pyspark.sql import DataFrame, SparkSession

from flowgauge.model import DEFAULT_TARGET_MINUTES
from flowgauge.operators import control_limits, cycles, distributions, sketches
from flowgauge.plans.definitions import WITH_HISTORY, PERCENTILES
from flowgauge.sources import tables
from flowgauge.sources.files import read_parquet, new_scratch_path


def cycle_time_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count cycles in one-hour duration buckets to show the long tail that an average hides."""
    return distributions.histogram(tables.events(spark, data_dir))


CYCLE_TIME_HISTOGRAM_SQL = f"""{WITH_HISTORY},
buckets AS (
    SELECT floor(minutes / 60)::BIGINT * 60 AS from_minutes, count(*) AS n
    FROM cycles WHERE minutes IS NOT NULL GROUP BY ALL
)
SELECT from_minutes, n AS cycles, 100 * n / sum(n) OVER () AS share_pct,
       100 * sum(n) OVER (ORDER BY from_minutes) / sum(n) OVER () AS cumulative_pct
FROM buckets
"""


def cycle_time_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute weekly cycle time percentiles and SLA attainment."""
    return distributions.weekly_trend(
        tables.events(spark, data_dir), DEFAULT_TARGET_MINUTES
    )


CYCLE_TIME_TREND_SQL = f"""{WITH_HISTORY}
SELECT week AS week_start, count(*) AS cycles, avg(minutes) AS avg_minutes, {PERCENTILES},
       100 * count(*) FILTER (minutes <= {DEFAULT_TARGET_MINUTES}) / count(*) AS attainment_pct
FROM cycles WHERE minutes IS NOT NULL GROUP BY ALL
"""


def cycle_time_by_class(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute cycle time percentiles by card kind and priority, with subtotals."""
    return distributions.cycle_stats_by_class(
        *tables.read_events_and_cards(spark, data_dir)
    )


CYCLE_TIME_BY_CLASS_SQL = f"""{WITH_HISTORY},
classed AS (
    SELECT minutes, coalesce(nullif(lower(trim(kind, ' ')), ''), 'unknown') AS kind,
           coalesce(nullif(lower(trim(priority, ' ')), ''), 'unknown') AS priority
    FROM board_cycles
)
SELECT ['both', 'kind', 'priority', 'all'][grouping(kind, priority) + 1] AS scope, kind, priority,
       count(*) AS cycles, avg(minutes) AS avg_minutes, {PERCENTILES}
FROM classed GROUP BY CUBE (kind, priority) HAVING count(*) > 0
"""


def cycle_time_by_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize cycle time by board WIP at card creation, to help set WIP limits."""
    return distributions.cycle_stats_by_wip(
        *tables.read_events_and_cards(spark, data_dir)
    )


CYCLE_TIME_BY_LOAD_SQL = f"""{WITH_HISTORY},
levels AS (
    SELECT board_id, hour, sum(sum(step)) OVER (PARTITION BY board_id ORDER BY hour) AS level
    FROM wip_steps JOIN cards USING (card_id) GROUP BY board_id, hour
)
SELECT c.board_id, coalesce(level, 0)::BIGINT AS wip, count(*) AS cycles,
       avg(minutes) AS avg_minutes, quantile_disc(minutes, 0.85) AS p85_minutes
FROM board_cycles c ASOF LEFT JOIN levels ON c.board_id = levels.board_id AND created_hour > hour
GROUP BY ALL
"""


def working_hours_cycle_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute cycle times in each board's working hours, excluding nights and weekends."""
    return cycles.working_hours_cycle_times(
        *tables.read_events_cards_boards(spark, data_dir)
    )


WORKING_HOURS_CYCLE_TIMES_SQL = f"""{WITH_HISTORY}
SELECT card_id, board_id, created_at, done_at, minutes AS cycle_minutes,
       coalesce(list_sum([
           greatest(least(epoch(timezone(zone, d + INTERVAL 17 HOUR)), floor(epoch(done_at)))
               - greatest(epoch(timezone(zone, d + INTERVAL 9 HOUR)), floor(epoch(created_at))), 0)
           FOR d IN generate_series(created_at::DATE - 1, done_at::DATE + 1, INTERVAL 1 DAY)
           IF isodow(d) <= 5
       ]), 0) / 60 AS working_minutes
FROM cycles JOIN zoned_cards USING (card_id) WHERE minutes IS NOT NULL
"""


def rolling_cycle_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast cycle time per board and day using rolling four-week percentiles."""
    return distributions.rolling_percentiles(
        *tables.read_events_and_cards(spark, data_dir)
    )


ROLLING_CYCLE_FORECAST_SQL = f"""{WITH_HISTORY}
SELECT board_id, flow_date, count(*) AS cycles, {PERCENTILES}
FROM (SELECT DISTINCT board_id, day AS flow_date FROM board_cycles)
JOIN board_cycles USING (board_id)
WHERE day BETWEEN flow_date - 27 AND flow_date GROUP BY ALL
"""


def forecast_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest whether 85% of each week's cycles fall within the p85 of the preceding weeks."""
    return distributions.backtest_percentile_forecast(
        *tables.read_events_and_cards(spark, data_dir)
    )


FORECAST_BACKTEST_SQL = f"""{WITH_HISTORY},
promises AS (
    SELECT board_id, week_start, count(*) AS history_cycles,
           quantile_disc(minutes, 0.85) AS promised_minutes
    FROM (SELECT DISTINCT board_id, week AS week_start FROM board_cycles)
    JOIN board_cycles USING (board_id)
    WHERE week >= week_start - INTERVAL 28 DAY AND week < week_start
    GROUP BY ALL HAVING count(*) >= 10
)
SELECT promises.*, count(*) AS cycles, count(*) FILTER (minutes <= promised_minutes) AS kept,
       100 * count(*) FILTER (minutes <= promised_minutes) / count(*) AS kept_pct
FROM promises JOIN board_cycles USING (board_id) WHERE week = week_start GROUP BY ALL
"""


def cycle_time_control_limits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each board's upper control limit for cycle time after removing outliers."""
    return control_limits.control_limits(*tables.read_events_and_cards(spark, data_dir))


CYCLE_TIME_CONTROL_LIMITS_SQL = f"""{WITH_HISTORY},
trimmed(board_id, step, n, mean, bound, longest) AS (
    SELECT board_id, -1, count(*), 0::DOUBLE, max(minutes), 'inf'::DOUBLE
    FROM board_cycles GROUP BY board_id
    UNION ALL
    SELECT board_id, step + 1, count(*), avg(round(minutes * 60)) / 60,
           avg(round(minutes * 60)) / 60 + 3 * coalesce(stddev_samp(minutes), 0), max(minutes)
    FROM trimmed JOIN board_cycles USING (board_id)
    WHERE longest > bound AND minutes <= bound GROUP BY board_id, step
)
SELECT board_id, max(n) AS cycles, max(n) - min(n) AS outliers, max(step) AS rounds,
       arg_max(mean, step) AS avg_minutes, arg_max(bound, step) AS limit_minutes
FROM trimmed GROUP BY board_id
"""


def cycle_percentile_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute monthly percentiles per team from stored daily sketches instead of raw events."""
    output_path = new_scratch_path(spark, "cycle-sketches")
    sketches.daily_cycle_sketches(
        *tables.read_events_cards_boards(spark, data_dir)
    ).write.parquet(output_path)
    return sketches.monthly_percentiles(
        read_parquet(spark, output_path, sketches.CYCLE_SKETCH_SCHEMA)
    )
