"""The hourly work-in-progress (WIP) timeline, updated incrementally from the stream."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from flowgauge.model import DOING, DONE, WIP_SCHEMA
from flowgauge.operators.wip import wip_moves, with_net
from flowgauge.scale.running import so_far
from flowgauge.sources.codec import decode_matching
from flowgauge.sources.upsert import UpsertTable
from flowgauge.streaming.consumer import Consumer


def track_wip(consumer: Consumer, out: str) -> StreamingQuery:
    """Upsert into `wip_table` after every micro-batch.

    Late events are never dropped: each updates its own hour and the running WIP of all later hours.
    The stored hourly rows are the only state, so no watermark is needed to bound it.
    """
    consumer = consumer.writing_to(out)
    table = wip_table(consumer.spark, out)

    def upsert_timeline(events: DataFrame, batch_id: int) -> None:
        batch_counts = wip_moves(events, "1 hour").withColumn("changed", F.lit(True))
        hourly_counts = (
            table.read(before=batch_id)
            .unionByName(batch_counts, allowMissingColumns=True)
            .groupBy("window_start")
            .agg(
                F.sum("entered").alias("entered"),
                F.sum("completed").alias("completed"),
                F.bool_or("changed").alias("changed"),
            )
        )
        window_spec = so_far("window_start")
        wip_df = with_net(hourly_counts).withColumns(
            {
                "wip": F.sum("net").over(window_spec),
                "changed": F.bool_or("changed").over(window_spec),
            }
        )
        table.upsert(wip_df.where("changed").drop("changed"), batch_id)

    transitions = decode_matching(consumer.records(), "to_status", [DOING, DONE])
    return consumer.for_each_batch(
        transitions.select("to_status", "ts"), upsert_timeline
    )


def wip_table(spark: SparkSession, path: str) -> UpsertTable:
    """Return the table that stores the hourly WIP timeline."""
    return UpsertTable(spark, path, WIP_SCHEMA, ["window_start"])
