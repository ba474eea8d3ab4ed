"""Queries that run the streaming jobs over a captured topic until they have caught up."""

from datetime import UTC, datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from flowgauge.jobs.snapshots import read_throughput
from flowgauge.model import CYCLE_SCHEMA, DEFAULT_TARGET_MINUTES
from flowgauge.plans.definitions import HOUR_BOUNDS, WITH_TOPIC
from flowgauge.sources import tables
from flowgauge.sources.files import read_parquet, new_scratch_path
from flowgauge.sources.topic import StartPosition
from flowgauge.streaming import cards, cycles, throughput, wip
from flowgauge.streaming.catch_up import LiveJob, catch_up_weekly
from flowgauge.streaming.consumer import Consumer

FIRST_START = datetime(2026, 4, 2, tzinfo=UTC)

_IS_FINAL = "hour + INTERVAL 70 MINUTE <= (SELECT max(ts) FROM completions)"


def live_throughput_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append the completion count of each finalized hourly window to a table, exactly once."""
    return read_throughput(
        spark, _run_once(spark, data_dir, throughput.store_throughput)
    )


LIVE_THROUGHPUT_STORE_SQL = f"""{WITH_TOPIC}
SELECT {HOUR_BOUNDS}, count(*) AS completed FROM completions WHERE {_IS_FINAL} GROUP BY hour
"""


def live_throughput_updates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Emit hourly completion counts as they change and return the latest count per window."""
    output_path = _run_once(spark, data_dir, throughput.track_throughput)
    return throughput.throughput_table(spark, output_path).read()


LIVE_THROUGHPUT_UPDATES_SQL = f"""{WITH_TOPIC}
SELECT {HOUR_BOUNDS}, count(*) AS completed FROM completions GROUP BY hour
"""


def live_throughput_restart(
    spark: SparkSession, data_dir: str, first_start: datetime = FIRST_START
) -> DataFrame:
    """Compute throughput across weekly restarts, skipping records appended before `first_start`."""
    output_path = _run_weekly(spark, data_dir, throughput.store_throughput, first_start)
    return read_throughput(spark, output_path)


LIVE_THROUGHPUT_RESTART_SQL = f"""{WITH_TOPIC},
delivered AS (
    SELECT hour, max(ts) OVER () AS newest,
           max(ts) OVER (ORDER BY floor(epoch(appended_at) / 604800)
                         GROUPS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS newest_before
    FROM completions WHERE appended_at >= TIMESTAMP '{FIRST_START:%Y-%m-%d %H:%M}'
)
SELECT {HOUR_BOUNDS}, count(*) AS completed FROM delivered
WHERE hour + INTERVAL 70 MINUTE <= newest
  AND hour + INTERVAL 70 MINUTE > coalesce(newest_before, '-infinity')
GROUP BY hour
"""


def live_dedup_throughput(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write hourly throughput after deduplicating redelivered completions."""
    return read_throughput(
        spark, _run_once(spark, data_dir, throughput.store_distinct_throughput)
    )


LIVE_DEDUP_THROUGHPUT_SQL = f"""{WITH_TOPIC}
SELECT {HOUR_BOUNDS}, count(DISTINCT (event_id, ts)) FILTER (event_id IS NOT NULL)
                      + count(*) FILTER (event_id IS NULL) AS completed
FROM completions WHERE {_IS_FINAL} GROUP BY hour
"""


def live_sliding_board_throughput(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count completions per board in 24-hour windows that slide every 6 hours."""
    job = partial(
        throughput.track_board_throughput, cards=tables.cards(spark, data_dir)
    )
    return throughput.board_throughput_table(
        spark, _run_once(spark, data_dir, job)
    ).read()


LIVE_SLIDING_BOARD_THROUGHPUT_SQL = f"""{WITH_TOPIC},
windowed AS (
    SELECT card_id, time_bucket(INTERVAL 6 HOUR, ts) - to_hours(unnest([0, 6, 12, 18])) AS opens
    FROM completions
)
SELECT board_id, opens AS window_start, opens + INTERVAL 24 HOUR AS window_end,
       count(*) AS completed
FROM windowed JOIN cards USING (card_id) GROUP BY ALL
"""


def live_cycle_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write each cycle of up to a week once its creation and completion events have arrived."""
    return read_parquet(
        spark, _run_once(spark, data_dir, cycles.store_cycle_times), CYCLE_SCHEMA
    )


LIVE_CYCLE_TIMES_SQL = f"""{WITH_TOPIC}
SELECT card_id, created_at, done_at, minutes AS cycle_minutes FROM cycles
WHERE done_at BETWEEN created_at AND created_at + INTERVAL 7 DAY
"""


def live_cycle_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally update daily cycle time percentiles and SLA attainment."""
    job = partial(cycles.track_cycle_percentiles, target_minutes=DEFAULT_TARGET_MINUTES)
    return cycles.read_cycle_percentiles(spark, _run_once(spark, data_dir, job))


def live_wip_timeline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain the hourly WIP timeline across weekly restarts and late events."""
    return wip.wip_table(spark, _run_weekly(spark, data_dir, wip.track_wip)).read()


LIVE_WIP_TIMELINE_SQL = f"{WITH_TOPIC} FROM hourly_wip"


def live_card_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain each card's current status across weekly restarts and out-of-order events."""
    return cards.read_card_state(
        spark, _run_weekly(spark, data_dir, cards.track_card_state)
    )


LIVE_CARD_STATE_SQL = f"""{WITH_TOPIC}
SELECT card_id, arg_max(to_status, n) AS status, max(ts) AS last_event_at,
       min(ts) FILTER (event_type = 'card_created') AS created_at,
       min(ts) FILTER (event_type = 'card_done') AS done_at, count(*) AS event_count
FROM ordered GROUP BY card_id
"""


def live_sla_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Emit one alert for each card that is not completed by its SLA deadline."""
    job = partial(cards.raise_sla_alerts, target_minutes=DEFAULT_TARGET_MINUTES)
    return cards.read_sla_alerts(spark, _run_once(spark, data_dir, job))


LIVE_SLA_ALERTS_SQL = f"""{WITH_TOPIC},
deadlines AS (SELECT *, created + 60 * {DEFAULT_TARGET_MINUTES} AS due FROM lifecycles)
SELECT card_id, make_timestamp(created * 1000000) AS created_at,
       make_timestamp(due * 1000000) AS due_at
FROM deadlines
WHERE (done IS NULL OR done > due)
  AND due < (SELECT max(s) - 600 FROM events
             WHERE event_type IN ('card_created', 'card_done') AND card_id IS NOT NULL)
"""


def live_flapping_cards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect bursts of status changes caused by automation moving a card back and forth."""
    output_path = _run_once(spark, data_dir, cards.store_flapping_bursts)
    return read_parquet(spark, output_path, cards.BURST_SCHEMA)


LIVE_FLAPPING_CARDS_SQL = f"""{WITH_TOPIC},
moved AS (
    SELECT card_id, ts,
           ts > lag(ts) OVER (PARTITION BY card_id ORDER BY ts) + INTERVAL 10 MINUTE AS after_pause
    FROM events WHERE event_type = 'card_moved' AND card_id IS NOT NULL AND ts IS NOT NULL
),
numbered AS (
    SELECT *, count(*) FILTER (after_pause) OVER (PARTITION BY card_id ORDER BY ts) AS burst
    FROM moved
)
SELECT card_id, min(ts) AS first_at, max(ts) AS last_at, count(*) AS moves
FROM numbered GROUP BY card_id, burst
HAVING moves >= 10 AND last_at + INTERVAL 20 MINUTE <= (SELECT max(ts) FROM moved)
"""


def _run_once(spark: SparkSession, data_dir: str, job: LiveJob) -> str:
    """Run a job over the whole topic in a single batch and return its output path."""
    output_path = new_scratch_path(spark, "live")
    job(
        Consumer(spark, tables.topic(data_dir), "earliest", drain=True), output_path
    ).awaitTermination()
    return output_path


def _run_weekly(
    spark: SparkSession, data_dir: str, job: LiveJob, start: StartPosition = "earliest"
) -> str:
    """Run a job over the topic in weekly batches and return its output path."""
    output_path = new_scratch_path(spark, "live")
    catch_up_weekly(Consumer(spark, tables.topic(data_dir), start), job, output_path)
    return output_path
