"""Streaming jobs that track individual cards."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from flowgauge.functions.events import earliest_event_time, has_fields, is_type
from flowgauge.functions.settings import query_setting
from flowgauge.functions.times import MINUTE, add_seconds, truncate_to_seconds
from flowgauge.model import CARD_CREATED, CARD_DONE, CARD_MOVED, EVENT_ORDER
from flowgauge.scale.joins import anti_join
from flowgauge.sources.codec import decode_events
from flowgauge.sources.files import staged
from flowgauge.sources.upsert import UpsertTable
from flowgauge.streaming.consumer import BatchHandler, Consumer

BURST_SCHEMA = "card_id string, first_at timestamp, last_at timestamp, moves bigint"

_STATE_SCHEMA = (
    "card_id string, last_event struct<ts timestamp, event_id string, to_status string>, "
    "created_at timestamp, done_at timestamp, event_count bigint"
)
# Deadlines are stored as integers because Parquet data skipping does not work on Spark's default
# timestamp encoding.
_DUE_COLUMN = "due_micros"
_ALERT_SCHEMA = f"card_id string, created_at timestamp, {_DUE_COLUMN} bigint"
_SLA_STATE_SCHEMA = (
    f"{_ALERT_SCHEMA}, latest_due_micros bigint, done_at timestamp, ts timestamp"
)
_STATE_STORE_CONF_PREFIX = "spark.sql.streaming.stateStore"
_CHANGELOG_CHECKPOINTING_CONF = (
    f"{_STATE_STORE_CONF_PREFIX}.rocksdb.changelogCheckpointing.enabled"
)
_ROCKSDB_PROVIDER = (
    "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
)
_LOCAL_SESSION_MERGE_CONF = (
    "spark.sql.streaming.sessionWindow.merge.sessions.in.local.partition"
)


def track_card_state(consumer: Consumer, out: str) -> StreamingQuery:
    """Upsert each card's latest status and milestone timestamps after each micro-batch.

    Every aggregate is a min, max or count, so arrival order does not matter. Each micro-batch
    looks up and writes only the cards it contains.
    """
    consumer = consumer.writing_to(out)
    cards = (
        decode_events(consumer.records())
        .where(has_fields("card_id", "ts", "to_status"))
        .groupBy("card_id")
        .agg(
            F.max(F.struct(*EVENT_ORDER)).alias("last_event"),
            earliest_event_time(CARD_CREATED).alias("created_at"),
            earliest_event_time(CARD_DONE).alias("done_at"),
            F.count("*").alias("event_count"),
        )
    )
    return _start_card_aggregation(
        consumer, cards, _state_table(consumer.spark, out).upsert
    )


def read_card_state(spark: SparkSession, path: str) -> DataFrame:
    """Return each card's status, event count, and last event, creation and completion times."""
    last_event_columns = (
        F.col("last_event.to_status").alias("status"),
        F.col("last_event.ts").alias("last_event_at"),
    )
    cards = _state_table(spark, path).read()
    return cards.select(
        "card_id", *last_event_columns, "created_at", "done_at", "event_count"
    )


def raise_sla_alerts(
    consumer: Consumer, out: str, target_minutes: int
) -> StreamingQuery:
    """Write one alert for each card that is not completed within `target_minutes` of creation.

    An alert is raised as soon as the watermark passes the deadline, even if the card has no
    further events, and is never retracted. Each micro-batch evaluates only the cards it contains
    and those that have just become due, which it looks up in files sorted by deadline.
    """
    consumer = consumer.writing_to(out)
    sla_state = UpsertTable(
        consumer.spark, f"{out}/clocks", _SLA_STATE_SCHEMA, ["card_id"], _DUE_COLUMN
    )
    alerts = _alert_table(consumer.spark, out)
    due_micros = F.col(_DUE_COLUMN)

    def compute_deadline_micros(created_at: Column) -> Column:
        return F.unix_micros(add_seconds(created_at, target_minutes * MINUTE))

    def check_deadlines(updates: DataFrame, batch_id: int) -> None:
        sla_state.upsert(updates, batch_id)
        updated_cards = sla_state.read_versions([batch_id])
        watermark = consumer.advance_watermark(batch_id, updated_cards)
        # A card's `due_micros` only decreases and its `latest_due_micros` only increases. If a
        # stale row passes both filters, so does the latest row, and min() selects its values.
        needs_evaluation = F.col("latest_due_micros") >= consumer.watermark_before(
            batch_id
        )
        breaches = (
            updated_cards.union(
                sla_state.read_unmerged(before=batch_id).where(needs_evaluation)
            )
            .where(due_micros < watermark)
            .groupBy("card_id")
            .agg(
                *(
                    F.min(name).alias(name)
                    for name in ("created_at", _DUE_COLUMN, "done_at")
                )
            )
            .where(~has_fields("done_at") | (F.unix_micros("done_at") > due_micros))
        )
        with staged(breaches.drop("done_at"), "overdue") as overdue:
            earliest_due = overdue.agg(
                F.least(F.min(due_micros), F.lit(watermark))
            ).first()[0]
            existing_alerts = alerts.read_unmerged(before=batch_id).where(
                due_micros >= earliest_due
            )
            alerts.upsert(anti_join(overdue, existing_alerts, "card_id"), batch_id)

    cards = (
        consumer.events(CARD_CREATED, CARD_DONE)
        .where(has_fields("card_id"))
        .withColumn("ts", truncate_to_seconds("ts"))
        .groupBy("card_id")
        .agg(
            earliest_event_time(CARD_CREATED).alias("created_at"),
            compute_deadline_micros(earliest_event_time(CARD_CREATED)).alias(
                _DUE_COLUMN
            ),
            compute_deadline_micros(
                F.max(F.when(is_type(CARD_CREATED), F.col("ts")))
            ).alias("latest_due_micros"),
            earliest_event_time(CARD_DONE).alias("done_at"),
            F.max("ts").alias("ts"),
        )
    )
    return _start_card_aggregation(consumer, cards, check_deadlines)


def read_sla_alerts(spark: SparkSession, path: str) -> DataFrame:
    """Return the SLA alerts raised so far."""
    due_at = F.timestamp_micros(_DUE_COLUMN).alias("due_at")
    return _alert_table(spark, path).read().select("card_id", "created_at", due_at)


def store_flapping_bursts(
    consumer: Consumer, out: str, gap_minutes: int = 10, min_moves: int = 10
) -> StreamingQuery:
    """Append each completed burst of at least `min_moves` moves of one card to `out`.

    A burst is a session window that closes after more than `gap_minutes` without a move. Sessions
    are merged within each partition before the shuffle, so a constantly flapping card does not
    cause skew by sending every move to a single task.
    """
    consumer = consumer.writing_to(out)
    bursts = (
        consumer.watermarked(consumer.events(CARD_MOVED).where(has_fields("card_id")))
        .groupBy("card_id", F.session_window("ts", f"{gap_minutes} minutes"))
        .agg(
            F.min("ts").alias("first_at"),
            F.max("ts").alias("last_at"),
            F.count("*").alias("moves"),
        )
        .where(F.col("moves") >= min_moves)
        .drop("session_window")
    )
    with query_setting(consumer.spark, _LOCAL_SESSION_MERGE_CONF, "true"):
        return consumer.append(consumer.in_real_time(bursts), out)


def _start_card_aggregation(
    consumer: Consumer, cards: DataFrame, batch_handler: BatchHandler
) -> StreamingQuery:
    """Start a per-card aggregation. State is never evicted, so it is kept on disk in RocksDB."""
    with (
        query_setting(
            consumer.spark,
            f"{_STATE_STORE_CONF_PREFIX}.providerClass",
            _ROCKSDB_PROVIDER,
        ),
        query_setting(consumer.spark, _CHANGELOG_CHECKPOINTING_CONF, "true"),
    ):
        return consumer.for_each_batch(cards, batch_handler, "update")


def _state_table(spark: SparkSession, path: str) -> UpsertTable:
    return UpsertTable(spark, path, _STATE_SCHEMA, ["card_id"])


def _alert_table(spark: SparkSession, path: str) -> UpsertTable:
    return UpsertTable(spark, f"{path}/alerts", _ALERT_SCHEMA, ["card_id"], _DUE_COLUMN)
