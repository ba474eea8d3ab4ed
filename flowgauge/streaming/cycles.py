"""Streaming cycle times, from a stream-stream join of creation and completion events."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from flowgauge.functions.events import has_fields
from flowgauge.functions.times import MINUTE, minutes_between, seconds_between, utc_date
from flowgauge.functions.values import percentage
from flowgauge.model import CARD_CREATED, CARD_DONE, RECORD_ID
from flowgauge.operators.summaries import REPORTED_PERCENTILES
from flowgauge.scale.hot_keys import (
    find_hot_join_keys,
    null_safe_isin,
    salt_bucket_count,
)
from flowgauge.scale.percentiles import percentile_name
from flowgauge.sources.codec import decode_matching, extract_raw_field
from flowgauge.sources.files import load_or_create_json
from flowgauge.sources.upsert import UpsertTable
from flowgauge.streaming.consumer import Consumer

MAX_CYCLE_DAYS = 7
# Default salt buckets per card for each join side. Runaway automations mostly repeat completions.
SALT_BUCKETS = {CARD_CREATED: 2, CARD_DONE: 8}

# A KLL sketch of this size takes about 50 KB and has a rank error of at most 0.15%.
_SKETCH_SIZE = 2000
_DAILY_SKETCH_SCHEMA = (
    "flow_date date, cycles bigint, within_target bigint, sketch binary"
)


def cycle_stream(consumer: Consumer, max_cycle_days: int = MAX_CYCLE_DAYS) -> DataFrame:
    """Join each creation to completions up to `max_cycle_days` later, once both have arrived.

    Events are evicted from state when they are too old to match. Any card may become a hot key, so
    every card is salted using `SALT_BUCKETS`: each side hashes its record ID to a bucket and is
    replicated across the other side's buckets, so each pair matches exactly once. Cards that are
    hot at startup get many more buckets on the skewed side. The join state depends on the salting
    config, so it is fixed on the first run.
    """
    config_path = f"{consumer.checkpoint}/grid.json"
    config = load_or_create_json(
        consumer.spark, config_path, lambda: _choose_salting_config(consumer)
    )

    def bucket_count(side: str, other_side: str) -> Column:
        hot_buckets = F.when(
            null_safe_isin(F.col("card_id"), config[side]), config["hot_lanes"]
        )
        return hot_buckets.when(
            null_safe_isin(F.col("card_id"), config[other_side]), 1
        ).otherwise(config["lanes"][side])

    def read_salted_events(side: str, other_side: str, timestamp_col: str) -> DataFrame:
        events = decode_matching(
            consumer.records(), "event_type", [side], keep=RECORD_ID
        )
        return consumer.watermarked(events.where(has_fields("card_id", "ts"))).select(
            "card_id",
            F.col("ts").alias(timestamp_col),
            F.pmod(F.xxhash64(*RECORD_ID), bucket_count(side, other_side))
            .cast("int")
            .alias(f"{side}_lane"),
            F.explode(F.sequence(F.lit(0), bucket_count(other_side, side) - 1)).alias(
                f"{other_side}_lane"
            ),
        )

    created_df = read_salted_events(CARD_CREATED, CARD_DONE, "created_at")
    done_df = read_salted_events(CARD_DONE, CARD_CREATED, "done_at")
    max_done_at = F.col("created_at") + F.expr(f"INTERVAL {24 * max_cycle_days} HOURS")
    pairs = created_df.join(
        done_df, ["card_id", f"{CARD_CREATED}_lane", f"{CARD_DONE}_lane"]
    )
    in_time_range = F.col("done_at").between(F.col("created_at"), max_done_at)
    pairs = consumer.in_real_time(pairs.where(in_time_range))
    minutes = minutes_between("created_at", "done_at").alias("cycle_minutes")
    return pairs.select("card_id", "created_at", "done_at", minutes)


def store_cycle_times(consumer: Consumer, out: str) -> StreamingQuery:
    """Append every cycle to `out` exactly once."""
    consumer = consumer.writing_to(out)
    return consumer.append(cycle_stream(consumer), out)


def track_cycle_percentiles(
    consumer: Consumer, out: str, target_minutes: float
) -> StreamingQuery:
    """Incrementally update daily cycle counts and quantile sketches in `out`."""
    consumer = consumer.writing_to(out)
    table = _daily_table(consumer.spark, out)
    seconds = seconds_between("created_at", "done_at")

    def merge_daily_stats(cycles: DataFrame, batch_id: int) -> None:
        batch_stats = cycles.groupBy(utc_date("done_at").alias("flow_date")).agg(
            F.count("*").alias("cycles"),
            F.count_if(F.col("cycle_minutes") <= target_minutes).alias("within_target"),
            F.kll_sketch_agg_bigint(seconds, _SKETCH_SIZE).alias("sketch"),
        )
        table.merge(
            batch_stats,
            batch_id,
            cycles=F.sum("cycles"),
            within_target=F.sum("within_target"),
            sketch=F.kll_merge_agg_bigint("sketch", _SKETCH_SIZE),
        )

    return consumer.for_each_batch(cycle_stream(consumer), merge_daily_stats)


def read_cycle_percentiles(spark: SparkSession, path: str) -> DataFrame:
    """Return each day's exact count and attainment, and approximate, uninterpolated percentiles."""
    percentiles = {
        percentile_name(p): F.kll_sketch_get_quantile_bigint("sketch", F.lit(p / 100))
        / MINUTE
        for p in REPORTED_PERCENTILES
    }
    attainment = percentage(F.col("within_target"), F.col("cycles"))
    daily_df = _daily_table(spark, path).read()
    metrics_df = daily_df.withColumns({"attainment_pct": attainment, **percentiles})
    return metrics_df.drop("within_target", "sketch")


def _choose_salting_config(consumer: Consumer) -> dict:
    event_type = extract_raw_field("event_type")
    is_creation = F.when(
        event_type.isin(CARD_CREATED, CARD_DONE), event_type == CARD_CREATED
    )
    left_keys, right_keys, _ = find_hot_join_keys(
        consumer.expected_records(), extract_raw_field("card_id"), is_creation
    )
    hot_keys = {CARD_CREATED: left_keys, CARD_DONE: right_keys}
    return hot_keys | {
        "lanes": SALT_BUCKETS,
        "hot_lanes": salt_bucket_count(consumer.spark),
    }


def _daily_table(spark: SparkSession, path: str) -> UpsertTable:
    return UpsertTable(spark, path, _DAILY_SKETCH_SCHEMA, ["flow_date"])
