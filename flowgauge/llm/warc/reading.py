"""Read WARC files into one row per record."""

import gzip
import io
import re
import zlib
from collections.abc import Iterator
from typing import BinaryIO

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from flowgauge.llm.common.arrays import Batches

_RECORD_ARROW_SCHEMA = pa.schema(
    {"path": pa.string(), "record": pa.binary(), "damage": pa.string()}
)
_CONTENT_LENGTH_PATTERN = re.compile(
    rb"^content-length:[ \t]*(\d{1,10})\s*$", re.IGNORECASE | re.MULTILINE
)
_GZIP_MAGIC = b"\x1f\x8b"
_BYTES_PER_BATCH = 2**23


def read_archives(spark: SparkSession, path: str) -> DataFrame:
    """Read plain or gzipped WARC files into `path, record, damage` rows.

    Records are framed by their declared length, so a block may contain any bytes. A corrupt file
    yields the records before the error, then a row with a null `record` and the error in `damage`.
    Each file is loaded whole by one task, so its stored size must fit in memory and be under 2 GB.
    """

    def parse_files(batches: Batches) -> Iterator[pa.RecordBatch]:
        rows, buffered_bytes = [], 0
        for batch in batches:
            for file_path, content in zip(batch["path"].to_pylist(), batch["content"]):
                for row in _rows(content.as_py()):
                    rows.append(row | {"path": file_path})
                    buffered_bytes += len(row.get("record", b""))
                    if buffered_bytes > _BYTES_PER_BATCH:
                        yield pa.RecordBatch.from_pylist(rows, _RECORD_ARROW_SCHEMA)
                        rows, buffered_bytes = [], 0
        yield pa.RecordBatch.from_pylist(rows, _RECORD_ARROW_SCHEMA)

    files = spark.read.format("binaryFile").load(path).select("path", "content")
    return files.mapInArrow(parse_files, "path string, record binary, damage string")


def _rows(content: bytes) -> Iterator[dict]:
    stream = io.BytesIO(content)
    try:
        for record in _iter_records(
            gzip.open(stream) if content.startswith(_GZIP_MAGIC) else stream
        ):
            yield {"record": record}
    except (ValueError, EOFError, gzip.BadGzipFile, zlib.error) as error:
        yield {"damage": str(error)}


def _iter_records(stream: BinaryIO) -> Iterator[bytes]:
    for line in filter(bytes.strip, stream):
        if not line.startswith(b"WARC/"):
            raise ValueError("a record does not start with its version")
        lines = [line]
        while lines[-1].strip(b"\r\n"):
            lines.append(stream.readline())
        header = b"".join(lines)
        if not (length_match := _CONTENT_LENGTH_PATTERN.search(header)):
            raise ValueError("a record has no length")
        block = stream.read(int(length_match[1]))
        if len(block) < int(length_match[1]):
            raise ValueError("a record is cut off")
        yield header + block
