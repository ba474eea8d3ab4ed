"""File, directory and scratch table utilities for any Hadoop-compatible file system."""

import json
import tempfile
import uuid
from collections.abc import Callable, Iterator, Sequence
from contextlib import ExitStack, contextmanager
from typing import Any
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flowgauge.functions.settings import query_setting

_DROP_SHUFFLE_FILES = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
_OPEN_FILES_PER_TASK = "spark.sql.maxConcurrentOutputFileWriters"
_PART = "scratch_part"


def new_scratch_path(spark: SparkSession, purpose: str) -> str:
    """Return a unique path in the shared checkpoint directory, accessible to all executors."""
    return _unique_path(_shared_folder(spark), purpose)


@contextmanager
def temporary_folder(
    spark: SparkSession, purpose: str, parent: str | None = None
) -> Iterator[str]:
    """Yield a unique path, by default in the checkpoint directory, and delete it on exit."""
    path = _unique_path(parent or _shared_folder(spark), purpose)
    try:
        yield path
    finally:
        fs, hadoop_path = _get_filesystem_and_path(spark, path)
        fs.delete(hadoop_path, True)


def materialize(rows: DataFrame, purpose: str) -> DataFrame:
    """Materialize `rows` as a scratch table, which survives executor loss and has a known size."""
    return _write_and_reload(rows, new_scratch_path(rows.sparkSession, purpose))


@contextmanager
def staged(rows: DataFrame, purpose: str) -> Iterator[DataFrame]:
    """Materialize `rows` as a temporary scratch table that is deleted on exit."""
    with temporary_folder(rows.sparkSession, purpose) as path:
        yield _write_and_reload(rows, path)


@contextmanager
def partly_staged(
    rows: DataFrame,
    purpose: str,
    lasting: Sequence[str],
    passing: Sequence[str],
    rows_per_file: int = 0,
) -> Iterator[tuple[DataFrame, DataFrame]]:
    """Materialize the `lasting` and `passing` columns as two scratch tables in a single pass.

    The first table is retained, as with `materialize`. The second is deleted on exit.
    `rows_per_file` limits the number of rows in each file; 0 means no limit.
    """
    spark = rows.sparkSession
    path = new_scratch_path(rows.sparkSession, purpose)
    cols_by_part = {"lasting": lasting, "passing": passing}
    partition_paths = {part: f"{path}/{_PART}={part}" for part in cols_by_part}
    masked_cols = {
        name: F.when(
            F.col(_PART).isin(
                [part for part in cols_by_part if name in cols_by_part[part]]
            ),
            rows[name],
        )
        for name in rows.columns
    }
    exploded_df = rows.withColumn(
        _PART, F.explode(F.lit(list(cols_by_part)))
    ).withColumns(masked_cols)

    def read_partition(part: str) -> DataFrame:
        make_folder(spark, partition_paths[part])
        return spark.read.schema(rows.select(*cols_by_part[part]).schema).parquet(
            partition_paths[part]
        )

    try:
        # With this many files open, a task falls back to sorting its rows and may spill to disk.
        with query_setting(spark, _OPEN_FILES_PER_TASK, "3"), _shuffle_file_cleanup(
            spark
        ):
            writer = exploded_df.write.option("maxRecordsPerFile", rows_per_file)
            writer.parquet(path, mode="errorifexists", partitionBy=_PART)
        yield read_partition("lasting"), read_partition("passing")
    finally:
        fs, hadoop_path = _get_filesystem_and_path(spark, partition_paths["passing"])
        fs.delete(hadoop_path, True)


class ScratchTables(ExitStack):
    """Context manager for multiple `staged` tables that are deleted together on exit."""

    def table(self, rows: DataFrame, purpose: str) -> DataFrame:
        """Materialize `rows` as a temporary scratch table."""
        return self.enter_context(staged(rows, purpose))


def read_parquet(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """Read Parquet with an explicit schema, which also works for an empty directory."""
    return spark.read.schema(schema).parquet(path)


def append_parquet(rows: DataFrame, path: str) -> None:
    """Append Parquet files. Rejects streaming sinks, whose commit log would hide the new files."""
    if exists(rows.sparkSession, f"{path}/_spark_metadata"):
        raise ValueError(f"{path} belongs to a stream and cannot be appended to")
    rows.write.parquet(path, mode="append")


def refresh_file_index(df: DataFrame) -> None:
    """Refresh a DataFrame's file index to include files added since it was defined."""
    catalog = df.sparkSession.catalog
    view = f"listed_{uuid.uuid4().hex}"
    df.createTempView(view)
    catalog.refreshTable(view)
    catalog.dropTempView(view)


def stream_parquet(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """Read a Parquet directory or a single Parquet file as a stream."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    if fs.isFile(hadoop_path):
        # The streaming file source needs a directory or glob, so use a glob for just this file.
        path = f"{hadoop_path.getParent().toString()}/{{{hadoop_path.getName()}}}"
    return spark.readStream.schema(schema).parquet(path)


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists at `path`."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    return fs.exists(hadoop_path)


def make_folder(spark: SparkSession, path: str) -> None:
    """Create a directory and its parents if they do not exist."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    fs.mkdirs(hadoop_path)


def glob_paths(spark: SparkSession, pattern: str) -> list[str]:
    """Return the paths that match a glob pattern."""
    fs, hadoop_path = _get_filesystem_and_path(spark, pattern)
    return [status.getPath().toString() for status in fs.globStatus(hadoop_path) or ()]


def file_sizes(df: DataFrame) -> list[int]:
    """Return the size in bytes of each of the DataFrame's input files."""
    spark = df.sparkSession
    path_class = spark._jvm.org.apache.hadoop.fs.Path
    hadoop_conf = spark._jsparkSession.sessionState().newHadoopConf()
    hadoop_paths = (path_class(unquote(uri)) for uri in df.inputFiles())
    return [
        path.getFileSystem(hadoop_conf).getFileStatus(path).getLen()
        for path in hadoop_paths
    ]


def parse_partition_number(path: str, name: str) -> int:
    """Parse the integer value of the innermost `name=number` partition directory in `path`."""
    return int(path.rpartition(f"/{name}=")[2].partition("/")[0])


def move(spark: SparkSession, source: str, target: str) -> None:
    """Rename a file or directory."""
    fs, hadoop_path = _get_filesystem_and_path(spark, source)
    if not fs.rename(hadoop_path, _get_filesystem_and_path(spark, target)[1]):
        raise OSError(f"could not move {source} to {target}")


def load_or_create_json(
    spark: SparkSession, path: str, decide: Callable[[], Any]
) -> Any:
    """Load a small JSON value from `path`, first writing `decide()` there if it is missing."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    if not fs.exists(hadoop_path):
        content = json.dumps(decide()).encode()
        temp_path = f"{path}.{uuid.uuid4().hex}"
        output_stream = fs.create(_get_filesystem_and_path(spark, temp_path)[1])
        try:
            output_stream.write(content)
        finally:
            output_stream.close()
        move(spark, temp_path, path)
    input_stream = fs.open(hadoop_path)
    try:
        return json.loads(input_stream.readAllBytes())
    finally:
        input_stream.close()


def _shared_folder(spark: SparkSession) -> str:
    sc = spark.sparkContext
    if (
        checkpoint_dir := spark.conf.get("spark.checkpoint.dir", None)
        or sc.getCheckpointDir()
    ):
        return checkpoint_dir
    if sc.master.partition("[")[0] != "local":
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that all executors share"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="flowgauge-"))
    return sc.getCheckpointDir()


def _unique_path(parent: str, purpose: str) -> str:
    return f"{parent.rstrip('/')}/{purpose}-{uuid.uuid4().hex}"


def _write_and_reload(rows: DataFrame, new_path: str) -> DataFrame:
    with _shuffle_file_cleanup(rows.sparkSession):
        rows.write.parquet(new_path, mode="errorifexists")
    return rows.sparkSession.read.schema(rows.schema).parquet(new_path)


@contextmanager
def _shuffle_file_cleanup(spark: SparkSession) -> Iterator[None]:
    """Delete shuffle files as soon as a write finishes, without waiting for garbage collection."""
    if spark.conf.get(_DROP_SHUFFLE_FILES) == "true":
        yield
        return
    spark.conf.set(_DROP_SHUFFLE_FILES, "true")
    try:
        yield
    finally:
        spark.conf.set(_DROP_SHUFFLE_FILES, "false")


def _get_filesystem_and_path(spark: SparkSession, path: str) -> tuple[Any, Any]:
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return (
        hadoop_path.getFileSystem(spark._jsparkSession.sessionState().newHadoopConf()),
        hadoop_path,
    )
