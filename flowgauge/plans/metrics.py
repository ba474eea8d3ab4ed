"""Throughput, cycle time, WIP and aging metrics over the full history, and their summaries."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from flowgauge.model import DEFAULT_WINDOW
from flowgauge.operators import aging, cycles, summaries, survival, wip
from flowgauge.operators import throughput as counting
from flowgauge.plans.definitions import HOUR_BOUNDS, WITH_HISTORY, ROUNDED_SUMMARY
from flowgauge.sources import tables

SLA_TARGETS = (0, 10, 60, 120, 1440)
WIDE_WORKFLOW = ("doing", "review", "blocked")


def throughput(
    spark: SparkSession, data_dir: str, window: str = DEFAULT_WINDOW
) -> DataFrame:
    """Count completions per window (hourly by default)."""
    return counting.throughput(tables.events(spark, data_dir), window)


THROUGHPUT_SQL = f"""{WITH_HISTORY}
SELECT {HOUR_BOUNDS}, count(*) AS completed FROM completions GROUP BY hour
"""


def throughput_total(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum completions across all hourly windows."""
    return summaries.throughput_total(throughput(spark, data_dir))


THROUGHPUT_TOTAL_SQL = (
    f"{WITH_HISTORY} SELECT count(*) AS total_completed FROM completions"
)


def throughput_run_chart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return gap-filled hourly throughput with a moving average and running total for charting."""
    return counting.run_chart(tables.events(spark, data_dir))


THROUGHPUT_RUN_CHART_SQL = f"""{WITH_HISTORY},
hours AS (
    SELECT unnest(generate_series(min(hour), max(hour), INTERVAL 1 HOUR)) AS hour FROM completions
)
SELECT hour AS window_start, count(ts) AS completed,
       avg(count(ts)) OVER (ORDER BY hour ROWS 23 PRECEDING) AS avg_24h,
       (sum(count(ts)) OVER (ORDER BY hour))::BIGINT AS total_completed
FROM hours LEFT JOIN completions USING (hour) GROUP BY hour
"""


def cycle_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute cycle time in minutes for every creation-completion pair of each card."""
    return cycles.cycle_times(tables.events(spark, data_dir))


CYCLE_TIMES_SQL = f"""{WITH_HISTORY}
SELECT card_id, created_at, done_at, minutes AS cycle_minutes FROM cycles
"""


def cycle_time_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize cycle time with its mean, exact percentiles and maximum."""
    return summaries.cycle_time_summary(
        cycles.weighted_cycles(tables.events(spark, data_dir))
    )


CYCLE_TIME_SUMMARY_SQL = f"{WITH_HISTORY} {ROUNDED_SUMMARY}"


def sla_attainment(
    spark: SparkSession, data_dir: str, targets: Sequence[float] = SLA_TARGETS
) -> DataFrame:
    """Compute the percentage of cycles within each SLA target (0 minutes to 1 day by default)."""
    weighted_cycles = cycles.weighted_cycles(tables.events(spark, data_dir))
    return summaries.sla_attainment(weighted_cycles, targets)


SLA_ATTAINMENT_SQL = f"""{WITH_HISTORY},
counts AS (
    SELECT target::DOUBLE AS target_minutes, (SELECT count(*) FROM cycles) AS cards,
           (SELECT count(*) FROM cycles WHERE minutes <= target) AS within_target
    FROM unnest({list(SLA_TARGETS)}) AS targets(target)
)
SELECT *, if(cards = 0, 0, (2000 * within_target + cards) // (2 * cards) / 10) AS attainment_pct
FROM counts
"""


def top_slowest(spark: SparkSession, data_dir: str, n: int = 5) -> DataFrame:
    """Return the `n` longest cycles, slowest first."""
    return summaries.top_slowest(
        cycles.longest_cycles(tables.events(spark, data_dir), n), n
    )


TOP_SLOWEST_SQL = f"""{WITH_HISTORY}
SELECT card_id, minutes AS cycle_minutes FROM cycles
ORDER BY minutes DESC NULLS LAST, card_id LIMIT 5
"""


def aging_wip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return cards that were never completed, oldest first."""
    return aging.aging_wip(tables.events(spark, data_dir))


AGING_WIP_SQL = f"""{WITH_HISTORY}
SELECT card_id, ts AS created_at, (SELECT ts FROM newest) AS as_of,
       ((SELECT s FROM newest) - s) / 60 AS age_minutes
FROM events ANTI JOIN (FROM events WHERE event_type = 'card_done') USING (card_id)
WHERE event_type = 'card_created'
ORDER BY age_minutes DESC NULLS LAST, card_id NULLS LAST, created_at
"""


def wip_timeline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the WIP timeline in one-minute windows."""
    return wip.wip_timeline(tables.events(spark, data_dir), "1 minute")


WIP_TIMELINE_SQL = f"""{WITH_HISTORY}
SELECT window_start, count(*) FILTER (step = 1) AS entered,
       count(*) FILTER (step = -1) AS completed, sum(step)::BIGINT AS net,
       (sum(sum(step)) OVER (ORDER BY window_start))::BIGINT AS wip
FROM (SELECT date_trunc('minute', ts) AS window_start, step FROM wip_steps)
GROUP BY window_start ORDER BY window_start
"""


def latest_wip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return WIP at the end of the latest hourly window."""
    hourly_wip = wip.with_wip_level(wip.wip_moves(tables.events(spark, data_dir)))
    return summaries.latest_wip(hourly_wip)


LATEST_WIP_SQL = f"""{WITH_HISTORY}
SELECT coalesce(sum(step), 0)::BIGINT AS current_wip FROM wip_steps
"""


def custom_workflow_wip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily WIP for a workflow that also counts `review` and `blocked` as in progress."""
    return wip.workflow_wip(tables.events(spark, data_dir), WIDE_WORKFLOW)


CUSTOM_WORKFLOW_WIP_SQL = f"""{WITH_HISTORY},
moves AS (
    SELECT day, lower(trim(to_status, ' ')) IN {WIDE_WORKFLOW} AS is_in,
           coalesce(lower(trim(from_status, ' ')) IN {WIDE_WORKFLOW}, false) AS was_in
    FROM events WHERE ts IS NOT NULL
)
SELECT day AS flow_date, count(*) FILTER (is_in) AS entered, count(*) FILTER (was_in) AS exited,
       (sum(entered - exited) OVER (ORDER BY day))::BIGINT AS wip
FROM moves WHERE is_in <> was_in GROUP BY day
"""


def aging_wip_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the count and age statistics of open cards for each day in the history."""
    return aging.aging_history(tables.events(spark, data_dir))


AGING_WIP_HISTORY_SQL = f"""{WITH_HISTORY},
days AS (SELECT DISTINCT day, epoch(day + 1)::BIGINT AS midnight FROM events WHERE ts IS NOT NULL)
SELECT day AS flow_date, count(card_id) AS open_cards,
       count(*) FILTER (midnight - created > 7 * 86400) AS over_week,
       avg(midnight - created) / 60 AS avg_age_minutes,
       max(midnight - created) / 60 AS max_age_minutes
FROM days LEFT JOIN lifecycles ON created < midnight AND coalesce(done, midnight) >= midnight
GROUP BY day
"""


def completion_survival(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the Kaplan-Meier survival curve by card age, treating open cards as censored."""
    return survival.completion_survival(tables.events(spark, data_dir))


COMPLETION_SURVIVAL_SQL = f"""{WITH_HISTORY},
ages AS (
    SELECT (coalesce(done, (SELECT s FROM newest)) - created) // 3600 AS age_hours, done
    FROM lifecycles WHERE done IS NULL OR done >= created
),
counts AS (
    SELECT age_hours, (sum(count(*)) OVER (ORDER BY age_hours DESC))::BIGINT AS at_risk,
           count(done) AS completed, count(*) - count(done) AS still_open
    FROM ages GROUP BY age_hours
)
SELECT *, product(1 - completed / at_risk) OVER (ORDER BY age_hours) AS survival FROM counts
"""
