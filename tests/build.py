"""Builders for small test inputs. All cards, boards and records here are synthetic."""

import json
from collections.abc import Iterable
from datetime import UTC, datetime, time, timedelta
from pathlib import Path
from typing import NamedTuple

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from flowgauge import model

BASE_TIME = datetime(2026, 1, 1, tzinfo=UTC)

SCHEMAS = {
    "board_events": model.EVENT_SCHEMA,
    "topic_records": model.RECORD_SCHEMA,
    "outbox_events": model.WIRE_EVENT_SCHEMA,
    "cards": model.CARD_SCHEMA,
    "boards": model.BOARD_SCHEMA,
}
_ARROW_TYPES = {
    "string": pa.string(),
    "int": pa.int32(),
    "bigint": pa.int64(),
    "double": pa.float64(),
    "timestamp": pa.timestamp("us", "UTC"),
}


class Event(NamedTuple):
    event_id: str | None
    event_type: str | None
    card_id: str | None
    from_status: str | None
    to_status: str | None
    ts: datetime | str | None

    def as_text(self) -> "Event":
        return self._replace(
            ts=self.ts.isoformat() if isinstance(self.ts, datetime) else self.ts
        )

    def as_json(self) -> str:
        return json.dumps(self.as_text()._asdict())


class Card(NamedTuple):
    card_id: str
    board_id: int = 1
    kind: str | None = None
    priority: str | None = None
    size_points: int | None = None
    title: str | None = None


class Board(NamedTuple):
    board_id: int = 1
    team_id: int | None = 1
    time_zone: str | None = None
    sla_minutes: float | None = None
    wip_limit: int | None = None


TimeLike = str | datetime | None


def at(time_of_day: TimeLike = "00:00", day: int = 0) -> datetime | None:
    """Parse a UTC time, `day` days after Thursday, 1 January 2026. Non-strings pass through."""
    if not isinstance(time_of_day, str):
        return time_of_day
    return datetime.combine(
        BASE_TIME + timedelta(days=day), time.fromisoformat(time_of_day), UTC
    )


def created(card: str | None, when: TimeLike, event_id: str | None = None) -> Event:
    return Event(event_id, "card_created", card, None, "todo", at(when))


def moved(
    card: str | None,
    when: TimeLike,
    source: str | None = "todo",
    target: str | None = "doing",
    event_id: str | None = None,
) -> Event:
    return Event(event_id, "card_moved", card, source, target, at(when))


def done(card: str | None, when: TimeLike, event_id: str | None = None) -> Event:
    return Event(event_id, "card_done", card, "doing", "done", at(when))


def cycle(card: str, minutes: float, start: TimeLike = "00:00") -> list[Event]:
    return [created(card, start), done(card, at(start) + timedelta(minutes=minutes))]


def as_records(
    messages: Iterable[Event | str | None], first_offset: int = 0
) -> list[tuple]:
    """Convert events or raw payloads to topic records, one second apart in a single partition."""
    return [
        (0, offset, BASE_TIME + timedelta(seconds=offset), *_key_and_value(message))
        for offset, message in enumerate(messages, first_offset)
    ]


def make_arrow_table(rows: Iterable[tuple], schema: str) -> pa.Table:
    fields = [field.split() for field in schema.split(",")]
    names = [name for name, _ in fields]
    arrow_schema = pa.schema([(name, _ARROW_TYPES[dtype]) for name, dtype in fields])
    named_rows = [dict(zip(names, row, strict=True)) for row in rows]
    return pa.Table.from_pylist(named_rows, arrow_schema)


def make_df(rows: Iterable[tuple], schema: str) -> DataFrame:
    return SparkSession.active().createDataFrame(make_arrow_table(rows, schema))


def history(*events: Event) -> DataFrame:
    return make_df(events, model.EVENT_SCHEMA)


def make_cards_df(*cards: Card | str) -> DataFrame:
    return make_df(
        [Card(c) if isinstance(c, str) else c for c in cards], model.CARD_SCHEMA
    )


def make_boards_df(*boards: Board) -> DataFrame:
    return make_df(boards, model.BOARD_SCHEMA)


def make_records_df(*messages: Event | str | None, first_offset: int = 0) -> DataFrame:
    return make_df(as_records(messages, first_offset), model.RECORD_SCHEMA)


def write_tables(folder: Path, **tables: Iterable[tuple]) -> str:
    """Write every table to `folder` as Parquet. Omitted tables are written empty."""
    for name, schema in SCHEMAS.items():
        pq.write_table(
            make_arrow_table(tables.get(name, ()), schema), folder / f"{name}.parquet"
        )
    return str(folder)


def _key_and_value(message: Event | str | None) -> tuple:
    return (
        (message.card_id, message.as_json())
        if isinstance(message, Event)
        else (None, message)
    )
