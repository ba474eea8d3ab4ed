"""Readers for the input tables, each a file or directory at `<data_dir>/<name>.parquet`."""

from pyspark.sql import DataFrame, SparkSession

from flowgauge.model import BOARD_SCHEMA, CARD_SCHEMA, EVENT_SCHEMA, WIRE_EVENT_SCHEMA
from flowgauge.sources.files import read_parquet, stream_parquet
from flowgauge.sources.topic import FolderTopic


def events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the typed event history. It has no primary key, and all fields are nullable."""
    return read_parquet(spark, f"{data_dir}/board_events.parquet", EVENT_SCHEMA)


def read_event_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the typed event history as a stream."""
    return stream_parquet(spark, f"{data_dir}/board_events.parquet", EVENT_SCHEMA)


def read_outbox(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the events waiting to be published, with every field as a string."""
    return read_parquet(spark, f"{data_dir}/outbox_events.parquet", WIRE_EVENT_SCHEMA)


def cards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the cards table: one row per card, with its board and creation-time attributes."""
    return read_parquet(spark, f"{data_dir}/cards.parquet", CARD_SCHEMA)


def boards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the boards table: one row per board, with its team and settings."""
    return read_parquet(spark, f"{data_dir}/boards.parquet", BOARD_SCHEMA)


def read_events_and_cards(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    """Read the inputs for per-board metrics."""
    return events(spark, data_dir), cards(spark, data_dir)


def read_events_cards_boards(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Read the inputs for metrics that also need a board's team or settings."""
    return events(spark, data_dir), cards(spark, data_dir), boards(spark, data_dir)


def topic(data_dir: str) -> FolderTopic:
    """Return the file-backed topic of raw event records."""
    return FolderTopic(f"{data_dir}/topic_records.parquet")
