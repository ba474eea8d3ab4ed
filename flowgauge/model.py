"""Event constants and the schemas of all input and stored datasets."""

# Event types and workflow statuses, in normal card lifecycle order.
CARD_CREATED = "card_created"
CARD_MOVED = "card_moved"
CARD_DONE = "card_done"
EVENT_TYPES = (CARD_CREATED, CARD_MOVED, CARD_DONE)

TODO = "todo"
DOING = "doing"
DONE = "done"
STATUSES = (TODO, DOING, DONE)

# Streaming job defaults: topic, window duration and allowed lateness.
DEFAULT_TOPIC = "board.events"
DEFAULT_WINDOW = "1 hour"
DEFAULT_LATENESS_MINUTES = 10

# Cycle-time target for the built-in queries that apply one target to all boards.
DEFAULT_TARGET_MINUTES = 120

# Event fields in serialization order. All are strings in the wire format.
EVENT_FIELDS = ("event_id", "event_type", "card_id", "from_status", "to_status", "ts")
WIRE_EVENT_SCHEMA = ", ".join(f"{field} string" for field in EVENT_FIELDS)
EVENT_SCHEMA = (
    "event_id string, event_type string, card_id string, from_status string, to_status string, "
    "ts timestamp"
)

# Sort key for a card's events. Timestamp ties are broken by event ID, then by status.
EVENT_ORDER = ("ts", "event_id", "to_status")

RECORD_ID = ("partition_no", "msg_offset")
RECORD_SCHEMA = (
    "partition_no bigint, msg_offset bigint, appended_at timestamp, msg_key string, "
    "msg_value string"
)
CARD_SCHEMA = "card_id string, board_id bigint, kind string, priority string, size_points int, title string"
BOARD_SCHEMA = "board_id bigint, team_id bigint, time_zone string, sla_minutes double, wip_limit int"

THROUGHPUT_SCHEMA = "window_start timestamp, window_end timestamp, completed bigint"
CYCLE_SCHEMA = (
    "card_id string, created_at timestamp, done_at timestamp, cycle_minutes double"
)
WIP_SCHEMA = (
    "window_start timestamp, entered bigint, completed bigint, net bigint, wip bigint"
)
