"""Query plans for topic health checks: late data, delivery delays and partition load."""

from pyspark.sql import DataFrame, SparkSession

from flowgauge.operators import topic_health
from flowgauge.plans.definitions import WITH_TOPIC
from flowgauge.sources import tables

LATENESS_ALLOWANCES = (0, 10, 60, 360, 1440, 10080)


def lateness_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the completions each watermark delay would drop, to help tune the streaming job."""
    return topic_health.lateness_profile(
        tables.topic(data_dir).read(spark), LATENESS_ALLOWANCES
    )


LATENESS_PROFILE_SQL = f"""{WITH_TOPIC},
fronts AS (
    SELECT hour, max(ts) OVER (ORDER BY appended_at
                               GROUPS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS front
    FROM completions
),
counts AS (
    SELECT allowance_minutes, (SELECT count(*) FROM fronts) AS completions, count(hour) AS lost,
           count(DISTINCT hour) AS hours_affected
    FROM unnest({list(LATENESS_ALLOWANCES)}) AS allowances(allowance_minutes)
    LEFT JOIN fronts ON hour + to_minutes(60 + allowance_minutes) <= front GROUP BY 1
)
SELECT *, if(completions = 0, 0, 100 * lost / completions) AS lost_pct FROM counts
"""


def board_delivery_delays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure event delivery delays per board, to detect slow connections and clock skew."""
    records = tables.topic(data_dir).read(spark)
    return topic_health.delivery_delays(records, tables.cards(spark, data_dir))


BOARD_DELIVERY_DELAYS_SQL = f"""{WITH_TOPIC},
delays AS (
    SELECT board_id, (floor(epoch(appended_at)) - s) / 60 AS minutes
    FROM events JOIN cards USING (card_id) WHERE ts IS NOT NULL
)
SELECT board_id, count(*) AS event_count, count(*) FILTER (minutes > 10) AS late,
       count(*) FILTER (minutes < -10) AS ahead, quantile_disc(minutes, 0.5) AS median_minutes,
       quantile_disc(minutes, 0.95) AS p95_minutes
FROM delays GROUP BY board_id
"""


def topic_partition_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each partition's daily load and hottest key, to find cards that overload the topic."""
    return topic_health.partition_load(tables.topic(data_dir).read(spark))


TOPIC_PARTITION_LOAD_SQL = """
WITH dated AS (
    SELECT *, make_timestamp(epoch_us(appended_at))::DATE AS flow_date FROM topic_records
),
busiest AS (
    SELECT flow_date, partition_no, msg_key AS busiest_key, count(*) AS busiest_key_records
    FROM dated WHERE msg_key IS NOT NULL GROUP BY 1, 2, 3
    QUALIFY row_number() OVER (PARTITION BY flow_date, partition_no
                               ORDER BY count(*) DESC, msg_key) = 1
)
SELECT flow_date, partition_no, count(*) AS record_count,
       coalesce(sum(strlen(msg_value)), 0)::BIGINT AS payload_bytes, busiest_key,
       busiest_key_records,
       100 * count(*) / sum(count(*)) OVER (PARTITION BY flow_date) AS share_pct
FROM dated LEFT JOIN busiest USING (flow_date, partition_no) GROUP BY 1, 2, 5, 6
"""
