"""Process a topic's backlog one week at a time, instead of in one huge micro-batch."""

from collections.abc import Callable
from dataclasses import replace

from pyspark.sql.streaming import StreamingQuery

from flowgauge.functions.times import WEEK, to_period_index
from flowgauge.model import RECORD_ID
from flowgauge.sources.files import (
    make_folder,
    glob_paths,
    move,
    parse_partition_number,
    temporary_folder,
)
from flowgauge.sources.topic import FolderTopic, appended_after
from flowgauge.streaming.consumer import Consumer

LiveJob = Callable[[Consumer, str], StreamingQuery]


def catch_up_weekly(consumer: Consumer, job: LiveJob, out: str) -> None:
    """Backfill `job` in weekly batches by `appended_at`, oldest first, restarting it for each.

    The watermark advances between batches, so the job's state stays as small as it would have been
    on a weekly schedule. Delivered batches are stored with the checkpoint, and a later call resumes
    with the records not yet delivered, regardless of when they were appended.
    """
    if consumer.start == "latest":
        raise ValueError("catching up needs a start in the past")
    consumer, spark = consumer.writing_to(out), consumer.spark
    deliveries_dir = f"{consumer.checkpoint}/deliveries"
    backfill_topic = FolderTopic(f"{deliveries_dir}/*")
    make_folder(spark, deliveries_dir)
    delivered_batch_count = len(glob_paths(spark, backfill_topic.path))

    skipped_until = backfill_topic.backlog_end(
        spark, consumer.start, consumer.checkpoint
    )
    records = appended_after(consumer.topic.read(spark), skipped_until)
    if delivered_batch_count:
        records = records.join(backfill_topic.read(spark), list(RECORD_ID), "left_anti")
    weekly_df = records.withColumn("week", to_period_index("appended_at", WEEK))
    backfill_consumer = replace(consumer, topic=backfill_topic, drain=True)
    with temporary_folder(spark, "waiting", parent=consumer.checkpoint) as staging_dir:
        weekly_df.write.parquet(staging_dir, partitionBy="week")
        week_dirs = glob_paths(spark, f"{staging_dir}/week=*")
        week_dirs.sort(key=lambda path: parse_partition_number(path, "week"))
        for batch_index, week_dir in enumerate(week_dirs, start=delivered_batch_count):
            move(spark, week_dir, f"{deliveries_dir}/{batch_index}")
            job(backfill_consumer, out).awaitTermination()
    if not week_dirs:
        job(backfill_consumer, out).awaitTermination()
