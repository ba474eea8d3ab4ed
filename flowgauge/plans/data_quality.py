"""Data quality checks and deduplication for the event log."""

from pyspark.sql import DataFrame, SparkSession

from flowgauge.jobs import history
from flowgauge.model import EVENT_TYPES, STATUSES
from flowgauge.operators import quality
from flowgauge.plans.definitions import EVENT_COLUMNS, WITH_HISTORY, WITH_TOPIC
from flowgauge.sources import tables
from flowgauge.sources.files import new_scratch_path


def validate_topic_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write valid records, quarantine invalid ones and return each record's validation result."""
    output_path = new_scratch_path(spark, "validated")
    history.write_validated(tables.topic(data_dir).read(spark), output_path)
    result_columns = ("partition_no", "msg_offset", "verdict")
    valid = history.read_valid(spark, output_path)
    quarantined = history.read_quarantine(spark, output_path)
    return valid.select(*result_columns).unionByName(
        quarantined.select(*result_columns)
    )


VALIDATE_TOPIC_RECORDS_SQL = f"""{WITH_TOPIC}
SELECT partition_no, msg_offset, CASE
    WHEN NOT well_formed THEN 'malformed'
    WHEN coalesce(event_id, '') = '' OR coalesce(card_id, '') = '' THEN 'missing_id'
    WHEN ts IS NULL THEN 'bad_ts'
    WHEN coalesce(event_type, '') NOT IN {EVENT_TYPES} THEN 'unknown_type'
    WHEN coalesce(to_status, '') NOT IN {STATUSES}
      OR coalesce(from_status, 'todo') NOT IN {STATUSES} THEN 'unknown_status'
    WHEN (event_type = 'card_done') <> (to_status = 'done') THEN 'type_mismatch'
    WHEN msg_key IS DISTINCT FROM card_id THEN 'key_mismatch'
    ELSE 'ok' END AS verdict
FROM decoded
"""


def dedupe_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write a deduplicated copy of the history so that redeliveries do not inflate metrics."""
    output_path = new_scratch_path(spark, "deduplicated")
    history.write_deduplicated(tables.events(spark, data_dir), output_path)
    return history.read_deduplicated(spark, output_path)


DEDUPE_HISTORY_SQL = f"""{WITH_HISTORY},
variants AS (SELECT *, count(*) AS n FROM history GROUP BY ALL)
SELECT {EVENT_COLUMNS}, n AS copies, 1::BIGINT AS versions FROM variants WHERE event_id IS NULL
UNION ALL
SELECT {EVENT_COLUMNS}, (sum(n) OVER same_id)::BIGINT, count(*) OVER same_id
FROM variants WHERE event_id IS NOT NULL
WINDOW same_id AS (PARTITION BY event_id)
QUALIFY row_number() OVER (same_id ORDER BY ts, event_type, card_id, from_status, to_status) = 1
"""


def lifecycle_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find cards with lifecycle anomalies that distort the metrics."""
    return quality.lifecycle_audit(tables.events(spark, data_dir))


LIFECYCLE_AUDIT_SQL = f"""{WITH_HISTORY},
flagged AS (
    SELECT card_id, count(*) FILTER (event_type = 'card_created') AS creations,
           count(*) FILTER (event_type = 'card_done') AS completions, creations = 0 AS no_creation,
           creations > 1 AS repeated_creation, completions > 1 AS repeated_completion,
           card_id IN (SELECT card_id FROM cycles WHERE done_at < created_at)
               AS done_before_created,
           completions > 0 AND count(*) FILTER (to_status = 'doing') = 0 AS never_started
    FROM events WHERE card_id IS NOT NULL GROUP BY card_id
)
FROM flagged
WHERE no_creation OR repeated_creation OR repeated_completion OR done_before_created
   OR never_started
"""


def missing_event_steps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect missing events from gaps in each card's event ID sequence."""
    return quality.find_missing_steps(tables.events(spark, data_dir))


MISSING_EVENT_STEPS_SQL = """
WITH ids AS (
    SELECT unnest(regexp_extract(event_id, '(?s)^(.+)-([0-9]{1,9})$', ['card_id', 'digits']))
    FROM board_events
),
steps AS (SELECT DISTINCT card_id, digits::BIGINT AS step FROM ids WHERE digits <> '')
SELECT card_id, lag(step, 1, 0) OVER (PARTITION BY card_id ORDER BY step) + 1 AS first_missing,
       step - 1 AS last_missing, step - first_missing AS missing
FROM steps QUALIFY missing > 0
"""
