"""Compact the streaming archive's small files without modifying its commit log.

Each run rewrites every date partition with new records to its own directory, then records the
superseded files in a manifest. The manifest update commits the run, so an interrupted run is safe
to retry. No files are deleted: a retention policy may remove the `superseded_files`.
"""

import uuid
from collections.abc import Collection
from dataclasses import dataclass, replace

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from flowgauge.model import RECORD_ID
from flowgauge.scale.running import with_running_aggregates
from flowgauge.scale.sizes import shuffle_partitions, spread_by
from flowgauge.sources.files import read_parquet
from flowgauge.sources.upsert import UpsertTable
from flowgauge.streaming.archive import ARCHIVE_SCHEMA, archive_events
from flowgauge.streaming.consumer import Consumer

RECORDS_PER_FILE = 1_000_000

_COMPACTED_DIR = "_compaction/merged"
_MANIFEST_DIR = "_compaction/ledger"
_MANIFEST_SCHEMA = "file string, superseded boolean"


@dataclass(frozen=True)
class CompactedArchive:
    """A compaction-aware view of the output directory of `archive_events`.

    The stream may keep running during compaction, but only one compaction may run at a time. File
    paths are relative to `path`. As in any scan, only the paths are collected to the driver.
    """

    spark: SparkSession
    path: str

    def compact(self, records_per_file: int = RECORDS_PER_FILE) -> None:
        """Rewrite each partition with new records as full files and at most one smaller file."""
        if records_per_file < 1:
            raise ValueError("a file must hold at least one record")
        superseded_by_file = self._fates()
        new_files, compacted_files = self._current_files(superseded_by_file)
        if not new_files:
            return
        partitions = set(map(_get_date_partition, new_files))
        stale_files = {
            file for file in compacted_files if _get_date_partition(file) in partitions
        }
        run_dir = f"{_COMPACTED_DIR}/run={uuid.uuid4().hex}/"
        writer = _repartition_by_file_size(
            self._read(new_files, stale_files), records_per_file
        ).write
        writer.option("maxRecordsPerFile", records_per_file).parquet(
            f"{self.path}/{run_dir}", partitionBy="event_date"
        )
        superseded_by_file |= dict.fromkeys(
            new_files | stale_files, True
        ) | dict.fromkeys(self._listed(run_dir), False)
        entries = pa.table(
            {
                "file": list(superseded_by_file),
                "superseded": list(superseded_by_file.values()),
            }
        )
        manifest = self._ledger()
        manifest.upsert(
            self.spark.createDataFrame(entries).coalesce(1), manifest.next_version()
        )

    def has_merged_files(self) -> bool:
        """Check whether the directory is an archive that has been compacted at least once."""
        return self._ledger().next_version() > 0

    def read(self) -> DataFrame:
        """Read each archived record once, including those added since the last compaction."""
        return self._read(*self._current_files(self._fates()))

    def inventory(self) -> DataFrame:
        """Return record, distinct event id and file counts and the time range per `event_date`."""
        return (
            self.read()
            .withColumn("file", F.input_file_name())
            .groupBy("event_date")
            .agg(
                F.count("*").alias("records"),
                F.count_distinct("event_id").alias("distinct_events"),
                F.min("ts").alias("first_at"),
                F.max("ts").alias("last_at"),
                F.count_distinct("file").alias("files"),
            )
        )

    def superseded_files(self) -> DataFrame:
        """Return each `file` no longer needed by `read`, later compactions or the stream."""
        return self._ledger().read().where("superseded").select("file")

    def _fates(self) -> dict[str, bool]:
        return dict(self._ledger().read().collect())

    def _current_files(
        self, superseded_by_file: dict[str, bool]
    ) -> tuple[set[str], set[str]]:
        """Return the committed stream files and the compacted files, excluding superseded ones."""
        compacted_files = {
            file for file, superseded in superseded_by_file.items() if not superseded
        }
        return self._listed() - superseded_by_file.keys(), compacted_files

    def _listed(self, subdir: str = "") -> set[str]:
        paths = read_parquet(
            self.spark, f"{self.path}/{subdir}", ARCHIVE_SCHEMA
        ).inputFiles()
        return {subdir + "/".join(path.split("/")[-2:]) for path in paths}

    def _read(
        self, new_files: Collection[str], compacted_files: Collection[str]
    ) -> DataFrame:
        def scan(files: Collection[str], base_path: str) -> DataFrame:
            reader = self.spark.read.schema(ARCHIVE_SCHEMA)
            if files:
                reader = reader.option("basePath", base_path)
            return reader.parquet(
                *(f"{self.path}/{file}" for file in sorted(files))
            ).drop("run")

        return scan(new_files, self.path).unionByName(
            scan(compacted_files, f"{self.path}/{_COMPACTED_DIR}")
        )

    def _ledger(self) -> UpsertTable:
        return UpsertTable(
            self.spark, f"{self.path}/{_MANIFEST_DIR}", _MANIFEST_SCHEMA, keys=[]
        )


def archive_and_compact(
    consumer: Consumer, out: str, records_per_file: int = RECORDS_PER_FILE
) -> StreamingQuery:
    """Archive all available topic records, compact the archive and return the terminated query."""
    query = archive_events(replace(consumer, drain=True), out)
    query.awaitTermination()
    CompactedArchive(consumer.spark, out).compact(records_per_file)
    return query


def _get_date_partition(file: str) -> str:
    return file.split("/")[-2]


def _repartition_by_file_size(records: DataFrame, records_per_file: int) -> DataFrame:
    """Repartition each date into file-sized chunks, so large dates are written in parallel."""
    block = F.pmod(
        F.xxhash64(*RECORD_ID), F.lit(shuffle_partitions(records.sparkSession))
    )
    with_unit_count = records.withColumn("one", F.lit(1))
    numbered = with_running_aggregates(
        with_unit_count,
        {"place": "one"},
        order=RECORD_ID,
        block=block,
        keys=["event_date"],
    )
    chunked = numbered.withColumn("part", F.expr(f"(place - 1) div {records_per_file}"))
    ordered = spread_by(chunked, "event_date", "part").sortWithinPartitions(
        "event_date", "ts"
    )
    return ordered.select(records.columns)
