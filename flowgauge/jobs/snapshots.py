"""Read and write stored metrics: cycle time and work-in-progress snapshots, and hourly throughput."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from flowgauge.model import CYCLE_SCHEMA, THROUGHPUT_SCHEMA, WIP_SCHEMA
from flowgauge.operators.cycles import cycle_times
from flowgauge.operators.throughput import throughput
from flowgauge.operators.wip import wip_moves, with_wip_level
from flowgauge.scale.concurrency import run_concurrently
from flowgauge.sources.files import read_parquet

CYCLE_FOLDER = "cycle_times"
WIP_FOLDER = "wip"
THROUGHPUT_FOLDER = "throughput"

_METRICS = {
    CYCLE_FOLDER: cycle_times,
    WIP_FOLDER: lambda events: with_wip_level(wip_moves(events)),
    THROUGHPUT_FOLDER: throughput,
}
BATCH_METRICS = (CYCLE_FOLDER, WIP_FOLDER)
ALL_METRICS = tuple(_METRICS)


def write_snapshots(
    events: DataFrame, metrics_dir: str, metrics: Sequence[str] = BATCH_METRICS
) -> None:
    """Overwrite the cycle time and hourly work-in-progress snapshots under `metrics_dir`.

    Pass `ALL_METRICS` to also backfill hourly throughput for events no streaming job has processed.
    """

    def write_metric(folder: str) -> None:
        _METRICS[folder](events).write.parquet(
            f"{metrics_dir}/{folder}", mode="overwrite"
        )

    run_concurrently(events.sparkSession, write_metric, metrics)


def read_cycle_times(spark: SparkSession, metrics_dir: str) -> DataFrame:
    """Read the cycle time snapshot."""
    return read_parquet(spark, f"{metrics_dir}/{CYCLE_FOLDER}", CYCLE_SCHEMA)


def read_wip(spark: SparkSession, metrics_dir: str) -> DataFrame:
    """Read the stored work-in-progress timeline."""
    return read_parquet(spark, f"{metrics_dir}/{WIP_FOLDER}", WIP_SCHEMA)


def read_throughput(spark: SparkSession, path: str) -> DataFrame:
    """Read stored throughput. For a streaming job's output, only committed windows are read."""
    return read_parquet(spark, path, THROUGHPUT_SCHEMA)
