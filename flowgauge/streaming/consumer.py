"""Source, checkpoint and trigger configuration shared by all streaming jobs."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace
from datetime import UTC, datetime, timedelta
from typing import Self

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from flowgauge.functions.events import has_fields
from flowgauge.model import DEFAULT_LATENESS_MINUTES, DEFAULT_WINDOW
from flowgauge.sources.codec import decode_matching
from flowgauge.sources.files import load_or_create_json
from flowgauge.sources.topic import StartPosition, Topic

BatchHandler = Callable[[DataFrame, int], None]

# Three thousand years in microseconds: enough to shift any event time past the epoch.
_TIME_SHIFT_MICROS = 3000 * 365 * 86_400 * 10**6


@dataclass(frozen=True)
class Consumer:
    """A streaming job's subscription to a topic.

    `checkpoint` defaults to `_checkpoint` under the job's output directory. With `drain`, a job
    processes the records available at startup and then stops, which suits scheduled runs. Otherwise
    it keeps running, triggering a micro-batch at most every `interval_seconds`.
    """

    spark: SparkSession
    topic: Topic
    start: StartPosition = "latest"
    checkpoint: str | None = None
    drain: bool = False
    lateness_minutes: int = DEFAULT_LATENESS_MINUTES
    interval_seconds: int = 0

    def writing_to(self, out: str) -> Self:
        """Return a copy whose checkpoint location defaults to `_checkpoint` under `out`."""
        return replace(self, checkpoint=self.checkpoint or f"{out}/_checkpoint")

    def records(self) -> DataFrame:
        """Return the stream of raw records."""
        return self.topic.read_stream(self.spark, self.start, self.checkpoint)

    def events(self, *event_types: str) -> DataFrame:
        """Return the stream of events of the given types with a non-null timestamp."""
        return decode_matching(self.records(), "event_type", event_types).where(
            has_fields("ts")
        )

    def watermarked(self, events: DataFrame, period: str = DEFAULT_WINDOW) -> DataFrame:
        """Apply a watermark with the allowed lateness. Only these events advance it.

        Spark's watermark starts in 1970 and would treat older events as late, so `ts` is shifted
        forward by a multiple of the window `period`. Use `in_real_time` to shift results back.
        """
        shifted_df = events.withColumn(
            "ts", _shift_timestamp("ts", self._head_start(period))
        )
        return shifted_df.withWatermark("ts", f"{self.lateness_minutes} minutes")

    def in_real_time(self, df: DataFrame, period: str = DEFAULT_WINDOW) -> DataFrame:
        """Undo the shift applied by `watermarked` in all timestamp columns."""
        timestamp_cols = [name for name, dtype in df.dtypes if dtype == "timestamp"]
        shift = -self._head_start(period)
        return df.withColumns(
            {name: _shift_timestamp(name, shift) for name in timestamp_cols}
        )

    def watermark_before(self, batch_id: int) -> int:
        """Return the previous micro-batch's `advance_watermark` result, in epoch microseconds."""
        return (
            self._stored_watermark(batch_id - 1, lambda: -_TIME_SHIFT_MICROS)
            if batch_id
            else -_TIME_SHIFT_MICROS
        )

    def advance_watermark(self, batch_id: int, events: DataFrame) -> int:
        """Advance, store and return the watermark using `ts`, for jobs that enforce it manually."""

        def compute_watermark() -> int:
            candidate = F.unix_micros(F.max("ts")) - self.lateness_minutes * 60 * 10**6
            previous = F.lit(self.watermark_before(batch_id))
            return events.agg(F.greatest(candidate, previous)).first()[0]

        return self._stored_watermark(batch_id, compute_watermark)

    def expected_records(self) -> DataFrame:
        """Return representative input as a static DataFrame: the backlog, or else the last day."""
        yesterday = datetime.now(UTC) - timedelta(days=1)
        return self.topic.read(
            self.spark, yesterday if self.start == "latest" else self.start
        )

    def append(
        self, df: DataFrame, out: str, partition_by: Sequence[str] = ()
    ) -> StreamingQuery:
        """Start appending a stream to a Parquet directory with exactly-once semantics."""
        writer = (
            df.writeStream.format("parquet")
            .option("path", out)
            .partitionBy(*partition_by)
        )
        return self.launch(writer)

    def for_each_batch(
        self, df: DataFrame, handler: BatchHandler, mode: str = "append"
    ) -> StreamingQuery:
        """Start a `foreachBatch` query. `handler` must tolerate a replay of the last batch."""
        return self.launch(df.writeStream.outputMode(mode).foreachBatch(handler))

    def launch(self, writer: DataStreamWriter) -> StreamingQuery:
        """Start a writer with this consumer's checkpoint and trigger."""
        return launch(writer, self.checkpoint, self.drain, self.interval_seconds)

    def _head_start(self, period: str) -> int:
        shift_df = self.spark.sql(
            f"VALUES timestamp_micros({_TIME_SHIFT_MICROS}) AS ahead(ts)"
        )
        return shift_df.select(F.unix_micros(F.window("ts", period)["start"])).first()[
            0
        ]

    def _stored_watermark(self, batch_id: int, compute: Callable[[], int]) -> int:
        return load_or_create_json(
            self.spark, f"{self.checkpoint}/watermarks/{batch_id}.json", compute
        )


def launch(
    writer: DataStreamWriter,
    checkpoint: str | None,
    drain: bool,
    interval_seconds: int = 0,
) -> StreamingQuery:
    """Start a writer. Without a checkpoint it cannot resume after a stop."""
    if checkpoint:
        writer = writer.option("checkpointLocation", checkpoint)
    if drain:
        return writer.trigger(availableNow=True).start()
    return writer.trigger(processingTime=f"{interval_seconds} seconds").start()


def _shift_timestamp(timestamp_col: str, microseconds: int) -> Column:
    return F.timestamp_micros(F.unix_micros(timestamp_col) + microseconds)
