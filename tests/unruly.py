"""Synthetic tables with deliberate event log data quality issues and key skew.

One card has repeated completion events, one has repeated creation events, one changes status
repeatedly without completing, and one event is duplicated thousands of times. Most cards belong to
the same board.
"""

import random
from datetime import timedelta

from tests.build import Board, Card, Event, at, created, done, moved

BOARDS = [
    Board(1, 10, "America/New_York", 120.0, 2),
    Board(2, 10, "Asia/Kathmandu", 0.0, 0),
    Board(3, None, "PST", None, None),
    Board(4, 20, None, 45.5, -1),
    Board(5, 30, "Europe/Berlin", 60.0, 1),
    Board(6, 40, "UTC", 60.0, 1),
]
_UNKNOWN_BOARD_ID = 99
_SPECIAL_CHAR_STATUSES = ['say "hé"\n> 漢', "😀", "～"]
_STATUSES = [
    "todo",
    "doing",
    "doing",
    "review",
    " Doing",
    "DONE",
    "done",
    *_SPECIAL_CHAR_STATUSES,
]
_MALFORMED_PAYLOADS = [
    None,
    "",
    "plain text",
    "[]",
    "null",
    '{"event_id": "cut-1", "card_id": "c',
]


def generate_tables() -> dict[str, list[tuple]]:
    """Generate deterministic rows for every table, keyed by table name."""
    rng = random.Random(11)
    card_ids = [f"C-{i}" for i in range(260)]
    events = [
        event for card_id in card_ids for event in _generate_card_events(card_id, rng)
    ] + _generate_event_bursts(rng)
    rng.shuffle(events)
    stored_events = [event for event in events if rng.random() < 0.8]
    published_events = [event for event in events if rng.random() < 0.7]
    known_card_ids = [*card_ids[5:], "CLOSER", "OPENER", "FLAPPER", "ECHO"]
    return {
        "board_events": stored_events,
        "topic_records": _generate_kafka_records(published_events, rng),
        "outbox_events": [event.as_text() for event in rng.choices(events, k=400)],
        "cards": [_generate_card(card_id, rng) for card_id in known_card_ids],
        "boards": BOARDS,
    }


def generate_tables_with_hot_key() -> dict[str, list[tuple]]:
    """Generate the base tables plus events for 1,000 cards sharing one ID around midnight."""
    rng, tables = random.Random(12), generate_tables()
    timestamps = [at("23:00", day=62) + timedelta(seconds=n * 7.3) for n in range(1000)]
    for make_event in (created, done):
        tables["board_events"] += [
            make_event("C-9", ts) for ts in [None, *rng.choices(timestamps, k=999)]
        ]
    return tables


def _generate_card_events(card_id: str, rng: random.Random) -> list[Event]:
    ts = at(day=rng.randrange(30, 95)) + timedelta(minutes=30 * rng.randrange(48))
    events = [created(card_id, ts, f"{card_id}-1")]
    status = "todo"
    for step in range(2, rng.randrange(2, 9)):
        ts += timedelta(
            seconds=rng.choice([0, 0.4, 59.9, 600, 3600, 7200, -5000, 400_000])
        )
        next_status = rng.choice(_STATUSES + ["done"] * 4)
        if next_status == "done" and rng.random() < 0.9:
            events.append(
                done(card_id, ts, f"{card_id}-{step}")._replace(from_status=status)
            )
        else:
            events.append(moved(card_id, ts, status, next_status, f"{card_id}-{step}"))
        status = next_status
    deliveries = [
        event for event in events for _ in range(rng.choice([1, 1, 1, 1, 2, 3]))
    ]
    return [_inject_nulls(event, rng) for event in deliveries]


def _inject_nulls(event: Event, rng: random.Random) -> Event:
    if rng.random() < 0.05:
        event = event._replace(ts=event.ts + timedelta(milliseconds=700))
    return event._replace(
        **{field: None for field in event._fields if rng.random() < 0.03}
    )


def _generate_event_bursts(rng: random.Random) -> list[Event]:
    def random_ts():
        return at(day=60) + timedelta(minutes=rng.randrange(9000))

    events = [
        created("CLOSER", at(day=61), "CLOSER-1"),
        done("OPENER", at(day=65), "OPENER-0"),
        created("FLAPPER", at(day=59), "FLAPPER-1"),
        created("ECHO", at(day=70), "ECHO-1"),
    ]
    for step in range(2, 2600):
        events += [
            done("CLOSER", random_ts(), f"CLOSER-{step}"),
            created("OPENER", random_ts(), f"OPENER-{step}"),
            moved(
                "FLAPPER",
                random_ts(),
                *rng.sample(["todo", "doing"], 2),
                f"FLAPPER-{step}",
            ),
            done("ECHO", at("01:00", day=70), "ECHO-3"),
        ]
    return events


def _generate_kafka_records(events: list[Event], rng: random.Random) -> list[tuple]:
    records = []
    for offset, event in enumerate(events):
        delay = timedelta(minutes=rng.choice([0, 0, 0, 5, 90, 15_000]))
        key = event.card_id if rng.random() < 0.97 else None
        value = (
            event.as_json() if rng.random() < 0.98 else rng.choice(_MALFORMED_PAYLOADS)
        )
        records.append(
            (offset % 3, offset, (event.ts or at(day=60)) + delay, key, value)
        )
    return [record for record in records if at(day=56) <= record[2] < at(day=105)]


def _generate_card(card_id: str, rng: random.Random) -> Card:
    return Card(
        card_id,
        (
            1
            if card_id.isalpha()
            else rng.choice([1, 1, 1, 1, 2, 3, 4, 5, _UNKNOWN_BOARD_ID])
        ),
        rng.choice(["bug", " Bug ", "task", "", None]),
        rng.choice(["high", "low", "unknown", None]),
        rng.choice([1, 8, None]),
        rng.choice([None, "Überall\n“quoted”"]),
    )
