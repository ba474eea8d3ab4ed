"""The event topic, backed by Kafka or by a directory of Parquet records.

Both implementations return the `RECORD_SCHEMA` columns and accept rows of `msg_key` and
`msg_value`, so jobs are independent of the transport.
"""

from collections.abc import Mapping
from dataclasses import dataclass, field
from datetime import datetime
from typing import Literal

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from flowgauge.model import DEFAULT_TOPIC, RECORD_SCHEMA
from flowgauge.scale.sizes import shuffle_partitions
from flowgauge.sources.files import (
    append_parquet,
    read_parquet,
    load_or_create_json,
    stream_parquet,
)

ReplayPosition = Literal["earliest"] | datetime
StartPosition = ReplayPosition | Literal["latest"]
"""A consumer's starting position on its first run. A restart always resumes from its checkpoint."""


@dataclass(frozen=True)
class KafkaTopic:
    """A Kafka topic. Requires Spark's Kafka connector on the classpath.

    All records for a card share a partition, so a skewed partition is read by multiple tasks.
    `options` are passed through to the connector, for example `kafka.security.protocol` or
    `maxOffsetsPerTrigger`.
    """

    bootstrap: str
    name: str = DEFAULT_TOPIC
    options: Mapping[str, str] = field(default_factory=dict)

    def read(
        self, spark: SparkSession, since: ReplayPosition = "earliest"
    ) -> DataFrame:
        """Read the topic's currently retained records as a batch."""
        options = self.source_options(since, tasks=shuffle_partitions(spark))
        return from_kafka(spark.read.load(format="kafka", **options))

    def read_stream(
        self,
        spark: SparkSession,
        start: StartPosition = "earliest",
        checkpoint: str | None = None,
    ) -> DataFrame:
        """Stream records from `start`. The connector stores that position in the checkpoint."""
        options = self.source_options(start, tasks=shuffle_partitions(spark))
        return from_kafka(spark.readStream.load(format="kafka", **options))

    def write(self, records_df: DataFrame) -> None:
        """Publish records at least once, blocking until the broker has acknowledged them all."""
        to_kafka(records_df).write.save(
            format="kafka", mode="append", **self.sink_options()
        )

    def stream_writer(self, records_df: DataFrame) -> DataStreamWriter:
        """Return a streaming writer with at-least-once delivery."""
        return (
            to_kafka(records_df)
            .writeStream.format("kafka")
            .options(**self.sink_options())
        )

    def source_options(self, start: StartPosition, tasks: int) -> dict[str, str]:
        """Return the connector options for reading from `start` with at least `tasks` tasks."""
        options = {"kafka.bootstrap.servers": self.bootstrap, "subscribe": self.name}
        if isinstance(start, datetime):
            options["startingTimestamp"] = str(round(start.timestamp() * 1000))
            options["startingOffsetsByTimestampStrategy"] = "latest"
        else:
            options["startingOffsets"] = start
        return {**options, "minPartitions": str(tasks), **self.options}

    def sink_options(self) -> dict[str, str]:
        """Return the connector options for writing, with a 50 ms linger to batch records."""
        options = {"kafka.bootstrap.servers": self.bootstrap, "topic": self.name}
        return {**options, "kafka.linger.ms": "50", **self.options}


@dataclass(frozen=True)
class FolderTopic:
    """A directory of Parquet records, used as a topic snapshot or in place of a Kafka broker."""

    path: str
    name: str = DEFAULT_TOPIC

    def read(
        self, spark: SparkSession, since: ReplayPosition = "earliest"
    ) -> DataFrame:
        """Read the current records as a batch. Those written by this class also set `topic`."""
        records_df = read_parquet(spark, self.path, f"topic string, {RECORD_SCHEMA}")
        return (
            records_df
            if since == "earliest"
            else records_df.where(F.col("appended_at") >= since)
        )

    def read_stream(
        self,
        spark: SparkSession,
        start: StartPosition = "earliest",
        checkpoint: str | None = None,
    ) -> DataFrame:
        """Stream records from `start`. That position is stored in the checkpoint."""
        records_df = stream_parquet(spark, self.path, RECORD_SCHEMA)
        return appended_after(records_df, self.backlog_end(spark, start, checkpoint))

    def backlog_end(
        self, spark: SparkSession, start: StartPosition, checkpoint: str | None
    ) -> int | None:
        """Return the last epoch microsecond that a consumer skips, fixed on its first run."""

        def compute_cutoff() -> int | None:
            if isinstance(start, datetime):
                return round(start.timestamp() * 1_000_000) - 1
            return self.end(spark) if start == "latest" else None

        return (
            load_or_create_json(spark, f"{checkpoint}/start.json", compute_cutoff)
            if checkpoint
            else compute_cutoff()
        )

    def end(self, spark: SparkSession) -> int | None:
        """Return the latest append time in epoch microseconds, or None if the topic is empty."""
        return self.read(spark).agg(F.unix_micros(F.max("appended_at"))).first()[0]

    def write(self, records_df: DataFrame) -> None:
        """Append records as new files."""
        append_parquet(self._stamped(records_df), self.path)

    def stream_writer(self, records_df: DataFrame) -> DataStreamWriter:
        """Return an exactly-once streaming writer. It must be the directory's only writer."""
        return (
            self._stamped(records_df)
            .writeStream.format("parquet")
            .option("path", self.path)
        )

    def _stamped(self, records_df: DataFrame) -> DataFrame:
        # Parallel writers share no counter, so these offsets identify records but are unordered.
        return records_df.select(
            F.lit(self.name).alias("topic"),
            F.spark_partition_id().cast("bigint").alias("partition_no"),
            F.shiftrightunsigned(F.xxhash64(F.uuid()), 1).alias("msg_offset"),
            F.current_timestamp().alias("appended_at"),
            "msg_key",
            "msg_value",
        )


Topic = KafkaTopic | FolderTopic


def appended_after(records_df: DataFrame, cutoff_micros: int | None) -> DataFrame:
    """Return the records appended after `cutoff_micros`, a value from `FolderTopic.end`."""
    if cutoff_micros is None:
        return records_df
    return records_df.where(
        F.col("appended_at") > F.timestamp_micros(F.lit(cutoff_micros))
    )


def from_kafka(kafka_df: DataFrame) -> DataFrame:
    """Convert Kafka connector rows to topic records."""
    return kafka_df.select(
        F.col("partition").cast("bigint").alias("partition_no"),
        F.col("offset").alias("msg_offset"),
        F.col("timestamp").alias("appended_at"),
        F.col("key").cast("string").alias("msg_key"),
        F.col("value").cast("string").alias("msg_value"),
    )


def to_kafka(records_df: DataFrame) -> DataFrame:
    """Convert topic records to UTF-8 encoded keys and values for the Kafka connector."""
    return records_df.select(
        F.col("msg_key").cast("binary").alias("key"),
        F.col("msg_value").cast("binary").alias("value"),
    )
