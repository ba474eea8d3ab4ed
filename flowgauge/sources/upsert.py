"""A versioned Parquet sink that upserts rows by key."""

from collections.abc import Iterable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from flowgauge.scale.joins import join_lookup
from flowgauge.sources.files import (
    glob_paths,
    parse_partition_number,
    read_parquet,
    staged,
)

_VERSION_COLUMN = "version"
_ATTEMPT_COLUMN = "attempt"
_VERSIONS_PER_COMPACTION = 16
_SUCCESS_MARKER = "_SUCCESS"
_SUCCESS_MARKER_CONF = "mapreduce.fileoutputcommitter.marksuccessfuljobs"


@dataclass(frozen=True)
class UpsertTable:
    """A merge-on-read table with a version directory per upsert; reads get each key's latest rows.

    An upsert writes only the changed rows and is committed once Spark writes its success marker.
    Rewriting a version creates a new attempt that supersedes the previous one, so replaying a
    micro-batch after a failure is idempotent and no file is ever deleted.
    Every 16th version compacts the previous 15, every 256th the previous 255, and so on. Reads
    therefore open few directories, and write amplification stays low.

    Keys must be non-null, and concurrent writers are not supported. Without keys, each version
    replaces all rows. Setting `sorted_by` enables data skipping for filters on that column.
    """

    spark: SparkSession
    path: str
    schema: str
    keys: list[str]
    sorted_by: str | None = None

    def read(self, before: int | None = None) -> DataFrame:
        """Read the current snapshot, or the snapshot just before version `before`."""
        end_version = self.next_version() if before is None else before
        if end_version == 0:
            return self.spark.read.schema(self.schema).parquet()
        return self._stacked(
            _covering_versions(end_version - 1) if self.keys else [end_version - 1]
        )

    def read_unmerged(self, before: int) -> DataFrame:
        """Scan the directories used by `read` without merging; may include superseded rows."""
        return self.read_versions(_covering_versions(before - 1))

    def read_versions(self, versions: Iterable[int]) -> DataFrame:
        """Read all rows in the given versions' directories."""
        return self.spark.read.schema(self.schema).parquet(
            *self._complete(versions).values()
        )

    def upsert(self, df: DataFrame, version: int) -> None:
        """Write `df` as the next version, or as a new attempt of the latest version."""
        adjacent_versions = self._complete([version - 1, version + 1])
        if version + 1 in adjacent_versions or (
            version > 0 and version - 1 not in adjacent_versions
        ):
            raise ValueError(
                f"{self.path} expects version {self.next_version()}, not {version}; "
                "a table belongs to the checkpoint that it was started with"
            )
        if not self.keys or _version_span(version) == 1:
            self._write(df, version)
            return
        with staged(
            df.withColumn(_VERSION_COLUMN, F.lit(version)), "changes"
        ) as changes_df:
            versions_to_compact = _covering_versions(
                version - 1, after=version - _version_span(version)
            )
            self._write(
                self._apply(self._stacked(versions_to_compact), changes_df), version
            )

    def merge(self, df: DataFrame, version: int, **aggregates: Column) -> None:
        """Upsert rows, one per key, after aggregating each with the key's existing row, if any.

        `aggregates` must provide an aggregate expression for every non-key column.
        """
        if version == 0:
            self.upsert(df, version)
            return
        agg_exprs = [expr.alias(name) for name, expr in aggregates.items()]
        with staged(df, "changes") as changes_df:
            existing_df = self.read(before=version).join(
                changes_df, self.keys, "left_semi"
            )
            self.upsert(
                existing_df.unionByName(changes_df).groupBy(*self.keys).agg(*agg_exprs),
                version,
            )

    def next_version(self) -> int:
        """Return the latest committed version plus one, or 0 for a new table."""
        return max(self._complete(), default=-1) + 1

    def _stacked(self, versions: list[int]) -> DataFrame:
        """Read and merge `versions`, which must be in ascending order."""
        version_paths = self._complete(versions)
        base_path, *change_paths = (version_paths[version] for version in versions)
        base_df = read_parquet(self.spark, base_path, self.schema)
        if not change_paths:
            return base_df
        reader = self.spark.read.schema(f"{self.schema}, {_VERSION_COLUMN} bigint")
        return self._apply(
            base_df, reader.option("basePath", self.path).parquet(*change_paths)
        )

    def _apply(self, base_df: DataFrame, changes_df: DataFrame) -> DataFrame:
        """Apply versioned changes to `base_df`, which is not shuffled if the changes are small."""
        latest_versions_df = changes_df.groupBy(*self.keys).agg(
            F.max(_VERSION_COLUMN).alias("newest")
        )
        union_df = base_df.unionByName(changes_df, allowMissingColumns=True)
        return (
            join_lookup(union_df, latest_versions_df, self.keys, "left")
            .where(F.col(_VERSION_COLUMN).eqNullSafe(F.col("newest")))
            .select(base_df.columns)
        )

    def _write(self, df: DataFrame, version: int) -> None:
        attempt = len(glob_paths(self.spark, self._folder(version, "*")))
        if self.sorted_by:
            df = df.sortWithinPartitions(self.sorted_by)
        df.write.option(_SUCCESS_MARKER_CONF, True).parquet(
            self._folder(version, attempt)
        )

    def _complete(self, versions: Iterable[int | str] = ("*",)) -> dict[int, str]:
        """Map each of `versions` to its latest committed attempt's path, if it has one."""
        # Look up versions individually so that a micro-batch never lists all earlier ones.
        patterns = (
            f"{self._folder(version, '*')}/{_SUCCESS_MARKER}" for version in versions
        )
        markers = (
            marker for pattern in patterns for marker in glob_paths(self.spark, pattern)
        )
        attempt_paths = (
            marker.removesuffix(f"/{_SUCCESS_MARKER}") for marker in markers
        )
        sorted_paths = sorted(
            attempt_paths,
            key=lambda path: parse_partition_number(path, _ATTEMPT_COLUMN),
        )
        return {
            parse_partition_number(path, _VERSION_COLUMN): path for path in sorted_paths
        }

    def _folder(self, version: int | str, attempt: int | str) -> str:
        return f"{self.path}/{_VERSION_COLUMN}={version}/{_ATTEMPT_COLUMN}={attempt}"


def _version_span(version: int) -> int:
    """Return how many versions are compacted into this version's directory, including itself."""
    span = 1
    while version and version % (span * _VERSIONS_PER_COMPACTION) == 0:
        span *= _VERSIONS_PER_COMPACTION
    return span


def _covering_versions(version: int, after: int = -1) -> list[int]:
    """Return the fewest versions that cover all changes in the range (`after`, `version`]."""
    return (
        [*_covering_versions(version - _version_span(version), after), version]
        if version > after
        else []
    )
