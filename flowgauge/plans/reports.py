"""Query plans for persisted metrics and the flow report built from them."""

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flowgauge.jobs import (
    end_to_end,
    incremental,
    purging,
    reconciliation,
    report,
    snapshots,
)
from flowgauge.jobs.retirement import TieredHistory
from flowgauge.model import DEFAULT_TARGET_MINUTES
from flowgauge.plans.definitions import (
    HOUR_BOUNDS,
    WITH_HISTORY_AND_TOPIC,
    WITH_HISTORY,
    WITH_TOPIC,
    ROUNDED_SUMMARY,
)
from flowgauge.sources import tables
from flowgauge.sources.files import new_scratch_path, staged, temporary_folder
from flowgauge.streaming.archive import read_archive
from flowgauge.streaming.catch_up import catch_up_weekly
from flowgauge.streaming.consumer import Consumer

RETIREMENT_CUTOFF = datetime(2026, 3, 5, tzinfo=UTC)

_WIP_AND_SLOWEST = """
    (SELECT coalesce(sum(step), 0)::BIGINT FROM wip_steps) AS current_wip,
    ARRAY(SELECT {'card_id': card_id, 'cycle_minutes': minutes} FROM cycles
          ORDER BY minutes DESC NULLS LAST, card_id LIMIT 5) AS slowest_cards"""


def metrics_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the cycle-time and work-in-progress snapshots and return their union."""
    output_dir = new_scratch_path(spark, "metrics")
    snapshots.write_snapshots(tables.events(spark, data_dir), output_dir)
    cycles = _with_metric_name(
        snapshots.read_cycle_times(spark, output_dir), snapshots.CYCLE_FOLDER
    )
    wip = _with_metric_name(snapshots.read_wip(spark, output_dir), snapshots.WIP_FOLDER)
    return cycles.unionByName(wip, allowMissingColumns=True)


METRICS_SNAPSHOT_SQL = f"""{WITH_HISTORY}
SELECT 'cycle_times' AS metric, card_id, created_at, done_at, minutes AS cycle_minutes FROM cycles
UNION ALL BY NAME
SELECT 'wip' AS metric, * FROM hourly_wip
"""


def flow_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write historical metrics and build the report, with the share of cycles within target."""
    output_dir = new_scratch_path(spark, "metrics")
    snapshots.write_snapshots(
        tables.events(spark, data_dir), output_dir, snapshots.ALL_METRICS
    )
    throughput_dir = f"{output_dir}/{snapshots.THROUGHPUT_FOLDER}"
    return report.build_report_from_storage(
        spark, output_dir, throughput_dir, DEFAULT_TARGET_MINUTES
    )


FLOW_REPORT_SQL = f"""{WITH_HISTORY},
on_time AS (SELECT count(*) FROM cycles WHERE minutes <= {DEFAULT_TARGET_MINUTES})
SELECT *, (SELECT count(*) FROM completions) AS total_completed, {_WIP_AND_SLOWEST},
       {DEFAULT_TARGET_MINUTES}::DOUBLE AS target_minutes,
       if(cards = 0, 0, (2000 * (FROM on_time) + cards) // (2 * cards) / 10) AS attainment_pct
FROM ({ROUNDED_SUMMARY})
"""


def topic_to_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the pipeline from raw topic to report: consume, archive, snapshot and summarise."""
    output_dir = new_scratch_path(spark, "topic-report")
    return end_to_end.run_report_pipeline(spark, tables.topic(data_dir), output_dir)


TOPIC_TO_REPORT_SQL = f"""{WITH_TOPIC},
settled AS (FROM completions QUALIFY hour + INTERVAL 70 MINUTE <= max(ts) OVER ())
SELECT *, (SELECT count(*) FROM settled) AS total_completed, {_WIP_AND_SLOWEST}
FROM ({ROUNDED_SUMMARY})
"""


def refresh_cycle_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Snapshot historical cycle times, then replace the rows of cards changed by topic events."""
    output_dir = new_scratch_path(spark, "cycle-snapshot")
    history = tables.events(spark, data_dir)
    incremental.refresh_cycle_snapshot(
        history, tables.topic(data_dir).read(spark), output_dir
    )
    return incremental.cycle_snapshot(spark, output_dir).read()


REFRESH_CYCLE_SNAPSHOT_SQL = f"""{WITH_HISTORY_AND_TOPIC}
SELECT card_id, created_at, done_at, minutes AS cycle_minutes,
       EXISTS (FROM new_events WHERE new_events.card_id = cycles.card_id
                                 AND event_type IN ('card_created', 'card_done')) AS refreshed
FROM cycles
"""


def backfill_throughput(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write historical hourly throughput, then upsert new and late completions from the topic."""
    output_dir = new_scratch_path(spark, "throughput")
    history = tables.events(spark, data_dir)
    incremental.backfill_throughput(
        history, tables.topic(data_dir).read(spark), output_dir
    )
    return incremental.throughput_table(spark, output_dir).read()


BACKFILL_THROUGHPUT_SQL = f"""{WITH_HISTORY_AND_TOPIC}
SELECT {HOUR_BOUNDS}, count(*) AS completed, count(*) FILTER (is_new) AS added,
       CASE added WHEN 0 THEN 'kept' WHEN completed THEN 'inserted' ELSE 'updated' END AS outcome
FROM completions GROUP BY hour
"""


def reconcile_throughput(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count and archive the topic in weekly batches, then report completions dropped as late."""
    output_dir = new_scratch_path(spark, "reconciliation")
    consumer = Consumer(spark, tables.topic(data_dir), "earliest")
    catch_up_weekly(consumer, reconciliation.count_and_archive, output_dir)
    stored_throughput = snapshots.read_throughput(spark, f"{output_dir}/throughput")
    return reconciliation.reconcile(
        stored_throughput, read_archive(spark, f"{output_dir}/events")
    )


RECONCILE_THROUGHPUT_SQL = f"""{WITH_TOPIC},
delivered AS (
    SELECT hour, max(ts) OVER () AS newest,
           max(ts) OVER (ORDER BY floor(epoch(appended_at) / 604800)
                         GROUPS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS newest_before
    FROM completions
)
SELECT {HOUR_BOUNDS},
       count(*) FILTER (hour + INTERVAL 70 MINUTE > coalesce(newest_before, '-infinity')) AS stored,
       count(*) AS recounted, recounted - stored AS dropped
FROM delivered WHERE hour + INTERVAL 70 MINUTE <= newest GROUP BY hour
"""


def card_status_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write each card's status periods, then update them with new and late topic events."""
    output_dir = new_scratch_path(spark, "status-periods")
    history = tables.events(spark, data_dir)
    incremental.update_status_periods(
        history, tables.topic(data_dir).read(spark), output_dir
    )
    return incremental.status_table(spark, output_dir).read()


CARD_STATUS_HISTORY_SQL = f"""{WITH_HISTORY_AND_TOPIC},
counting AS (
    FROM (FROM history UNION ALL BY NAME FROM decoded)
    WHERE card_id IS NOT NULL AND ts IS NOT NULL AND to_status IS NOT NULL
    QUALIFY 1 = row_number() OVER (PARTITION BY card_id, ts
                                   ORDER BY event_id DESC NULLS LAST, to_status DESC)
),
changes AS (
    FROM counting
    QUALIFY to_status IS DISTINCT FROM lag(to_status) OVER (PARTITION BY card_id ORDER BY ts)
)
SELECT card_id, to_status AS status, ts AS valid_from,
       lead(ts) OVER (PARTITION BY card_id ORDER BY ts) AS valid_to
FROM changes
"""


def retire_finished_cards(
    spark: SparkSession, data_dir: str, cutoff: datetime = RETIREMENT_CUTOFF
) -> DataFrame:
    """Move long-finished cards to cold storage, and show that the hourly metrics are unchanged."""
    history = TieredHistory(spark, new_scratch_path(spark, "working-history"))
    history.start(tables.events(spark, data_dir))
    history.retire(cutoff)
    return history.hourly_figures()


RETIRE_FINISHED_CARDS_SQL = f"""{WITH_HISTORY},
fates AS (
    SELECT card_id, count(*) FILTER (event_type = 'card_created') AS creations,
           count(ts) FILTER (event_type = 'card_done') > 0
           AND max(ts) < TIMESTAMP '{RETIREMENT_CUTOFF:%Y-%m-%d %H:%M}' AS retires
    FROM events GROUP BY card_id
),
hours AS (
    SELECT hour AS window_start, count(*) FILTER (retires IS NOT true) AS kept,
           count(*) FILTER (retires) AS retired
    FROM events LEFT JOIN fates USING (card_id) GROUP BY hour
),
metrics AS (
    SELECT hour AS window_start, count(*) FILTER (event_type = 'card_done') AS completed,
           coalesce(sum(creations) FILTER (event_type = 'card_done'), 0)::BIGINT AS cycles,
           (sum(count(*) FILTER (to_status = 'doing') - count(*) FILTER (to_status = 'done'))
            OVER (ORDER BY hour))::BIGINT AS wip
    FROM events LEFT JOIN fates USING (card_id) WHERE ts IS NOT NULL GROUP BY hour
)
FROM hours LEFT JOIN metrics USING (window_start)
"""


def purge_deleted_cards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the history and its metrics, purge deleted cards, and summarise the result by date."""
    output_dir = new_scratch_path(spark, "purged")
    events, cards = tables.read_events_and_cards(spark, data_dir)
    with staged(events, "history") as history, temporary_folder(
        spark, "metrics"
    ) as metrics_dir:
        snapshots.write_snapshots(history, metrics_dir, snapshots.ALL_METRICS)
        purging.purge(history, metrics_dir, cards, output_dir)
    return purging.compute_daily_metrics(spark, output_dir)


PURGE_DELETED_CARDS_SQL = f"""{WITH_HISTORY},
spellings AS (
    SELECT card_id, is_listed, translate(trim(card_id, ' '), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ',
                                                             'abcdefghijklmnopqrstuvwxyz') AS id
    FROM (SELECT card_id, true AS is_listed FROM cards UNION SELECT card_id, false FROM events)
),
living AS (
    SELECT card_id, count(*) FILTER (event_type = 'card_created') AS creations FROM events
    SEMI JOIN (FROM spellings QUALIFY bool_or(is_listed) OVER (PARTITION BY id)) USING (card_id)
    GROUP BY card_id
),
judged AS (
    SELECT *, card_id IS NULL OR creations IS NOT NULL AS stays
    FROM events LEFT JOIN living USING (card_id)
),
days AS (
    SELECT day AS event_date, count(*) FILTER (NOT stays) AS erased, count(*) FILTER (stays) AS kept
    FROM judged GROUP BY day
),
metrics AS (
    SELECT day AS event_date, count(*) FILTER (stays AND event_type = 'card_done') AS completed,
           coalesce(sum(creations) FILTER (event_type = 'card_done'), 0)::BIGINT AS cycles,
           (sum(count(*) FILTER (stays AND to_status = 'doing')
                - count(*) FILTER (stays AND to_status = 'done'))
            OVER (ORDER BY day))::BIGINT AS wip
    FROM judged WHERE ts IS NOT NULL GROUP BY day
)
FROM days LEFT JOIN metrics USING (event_date)
"""


def _with_metric_name(rows: DataFrame, metric: str) -> DataFrame:
    return rows.select(F.lit(metric).alias("metric"), "*")
