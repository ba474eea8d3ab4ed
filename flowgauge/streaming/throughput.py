"""Streaming throughput. Only completions advance the watermark, so no other event closes a window."""

from contextlib import AbstractContextManager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from flowgauge.functions.events import has_fields
from flowgauge.functions.settings import query_setting
from flowgauge.model import CARD_DONE, DEFAULT_WINDOW, THROUGHPUT_SCHEMA
from flowgauge.operators.lookups import card_boards
from flowgauge.operators.throughput import flatten_window, throughput
from flowgauge.scale.sizes import shuffle_partitions
from flowgauge.sources.files import refresh_file_index, staged
from flowgauge.sources.upsert import UpsertTable
from flowgauge.streaming.consumer import Consumer

_MAX_CONSOLE_ROWS = 2**31 - 2
_TASKS_PER_STATE_PARTITION = 100


def store_throughput(
    consumer: Consumer, out: str, window: str = DEFAULT_WINDOW
) -> StreamingQuery:
    """Append each window's count to `out` once, when the watermark reaches the window end.

    Completions that arrive after that are dropped.
    """
    consumer = consumer.writing_to(out)
    with _limit_state_partitions(consumer.spark):
        return consumer.append(_throughput_stream(consumer, window), out)


def store_distinct_throughput(
    consumer: Consumer, out: str, window: str = DEFAULT_WINDOW
) -> StreamingQuery:
    """Like `store_throughput`, but deduplicate completions by event ID and timestamp.

    Uses an aggregation rather than `dropDuplicates`: partial aggregation collapses duplicates
    before the shuffle, and an ID stays in state for exactly as long as its window is open.
    """
    consumer = consumer.writing_to(out)
    counts = (
        consumer.watermarked(consumer.events(CARD_DONE), window)
        .groupBy(
            F.window("ts", window), "event_id", F.unix_micros("ts").alias("instant")
        )
        .agg(F.count("*").alias("copies"))
        .groupBy("window")
        .agg(
            F.sum(F.when(has_fields("event_id"), 1).otherwise(F.col("copies"))).alias(
                "completed"
            )
        )
    )
    return consumer.append(consumer.in_real_time(flatten_window(counts), window), out)


def show_throughput(consumer: Consumer, window: str = DEFAULT_WINDOW) -> StreamingQuery:
    """Print every updated window count, untruncated, without waiting for the window to close."""
    writer = _throughput_stream(consumer, window).writeStream.outputMode("update")
    with _limit_state_partitions(consumer.spark):
        return consumer.launch(
            writer.format("console").options(truncate=False, numRows=_MAX_CONSOLE_ROWS)
        )


def track_throughput(
    consumer: Consumer, out: str, window: str = DEFAULT_WINDOW
) -> StreamingQuery:
    """Like `show_throughput`, but upsert the updated counts into `throughput_table`."""
    consumer = consumer.writing_to(out)
    counts = _throughput_stream(consumer, window)
    table = throughput_table(consumer.spark, out)
    with _limit_state_partitions(consumer.spark):
        return consumer.for_each_batch(counts, table.upsert, "update")


def throughput_table(spark: SparkSession, path: str) -> UpsertTable:
    """Return the table of latest counts per window, including open windows."""
    return UpsertTable(spark, path, THROUGHPUT_SCHEMA, ["window_start"])


def track_board_throughput(
    consumer: Consumer,
    out: str,
    cards: DataFrame,
    window: str = "24 hours",
    slide: str = "6 hours",
) -> StreamingQuery:
    """Upsert completion counts per board and sliding window into `board_throughput_table`.

    Each micro-batch is pre-aggregated by card and window to avoid skew from hot keys. The file
    index of `cards` is refreshed only afterwards, so the join sees every card written by then.
    The counts are added to a state table of open windows; closed windows are never read again.
    """
    consumer = consumer.writing_to(out)
    table = board_throughput_table(consumer.spark, out)
    schema = f"{table.schema}, changed boolean"
    open_windows = UpsertTable(
        consumer.spark, f"{consumer.checkpoint}/open-windows", schema, []
    )

    def upsert_board_counts(completions: DataFrame, batch_id: int) -> None:
        per_card = completions.groupBy("card_id", F.window("ts", window, slide))
        per_card = per_card.agg(
            F.count("*").alias("completed"), F.max("ts").alias("ts")
        )
        with staged(flatten_window(per_card), "card-windows") as batch_counts:
            refresh_file_index(cards)
            totals = (
                batch_counts.join(card_boards(cards), "card_id")
                .unionByName(
                    open_windows.read(before=batch_id), allowMissingColumns=True
                )
                .where(
                    F.unix_micros("window_end") > consumer.watermark_before(batch_id)
                )
                .groupBy("board_id", "window_start", "window_end")
                .agg(
                    F.sum("completed").alias("completed"),
                    F.max(has_fields("card_id")).alias("changed"),
                )
            )
            open_windows.upsert(totals, batch_id)
            consumer.advance_watermark(batch_id, batch_counts)
        changes = open_windows.read(before=batch_id + 1).where("changed")
        table.upsert(changes.drop("changed"), batch_id)

    return consumer.for_each_batch(
        consumer.events(CARD_DONE).select("card_id", "ts"), upsert_board_counts
    )


def board_throughput_table(spark: SparkSession, path: str) -> UpsertTable:
    """Return the table of latest counts per board and window, including open windows."""
    schema = f"board_id bigint, {THROUGHPUT_SCHEMA}"
    return UpsertTable(spark, path, schema, ["board_id", "window_start"])


def _throughput_stream(consumer: Consumer, window: str) -> DataFrame:
    completions = consumer.watermarked(consumer.events(CARD_DONE), window)
    return consumer.in_real_time(throughput(completions, window), window)


def _limit_state_partitions(spark: SparkSession) -> AbstractContextManager:
    """Use fewer state partitions, as state is one count per open window, pre-aggregated per task.

    Each state partition costs a task and a checkpoint file per micro-batch, even if it is empty.
    """
    num_partitions = 1 + shuffle_partitions(spark) // _TASKS_PER_STATE_PARTITION
    return query_setting(spark, "spark.sql.shuffle.partitions", str(num_partitions))
