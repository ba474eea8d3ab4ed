"""Keep the active history small by moving old completed cards to cold storage, retaining metrics.

All of a card's events are retired together, so retired and active metrics are additive. Each run
writes the cold events and their aggregates first and the pruned history last. That final write
commits the run, so an interrupted run is safe to retry.
"""

from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from flowgauge.functions.events import enters_status, has_fields, is_type
from flowgauge.functions.times import HOUR, to_period_index, period_start
from flowgauge.functions.values import total
from flowgauge.model import (
    CARD_DONE,
    CYCLE_SCHEMA,
    DOING,
    DONE,
    EVENT_FIELDS,
    EVENT_SCHEMA,
)
from flowgauge.operators.cycles import weighted_cycles, cycle_times
from flowgauge.scale.joins import join_lookup
from flowgauge.scale.running import so_far
from flowgauge.sources.files import staged
from flowgauge.sources.upsert import UpsertTable

_SCHEMAS = {
    "history": EVENT_SCHEMA,
    "cold": EVENT_SCHEMA,
    "carried_cycles": CYCLE_SCHEMA,
    "carried_hours": "hour bigint, retired bigint, completed bigint, net bigint",
}


@dataclass(frozen=True)
class TieredHistory:
    """Tiered storage for active cards' events and retired cards' events and aggregates."""

    spark: SparkSession
    path: str

    def start(self, events: DataFrame) -> None:
        """Initialize the history table if it does not already exist."""
        if not self._table("history").next_version():
            self._table("history").upsert(events.select(*EVENT_FIELDS), version=0)

    def retire(self, cutoff: datetime) -> None:
        """Move completed cards whose latest event is before `cutoff` to cold storage."""
        events, version = self.events(), self._runs()
        card_eligibility = (
            events.where(has_fields("card_id", "ts"))
            .groupBy("card_id")
            .agg(
                (F.bool_or(is_type(CARD_DONE)) & (F.max("ts") < cutoff)).alias(
                    "retires"
                )
            )
        )
        with staged(
            card_eligibility.where("retires"), "retiring-cards"
        ) as eligible_cards:
            flagged_events = join_lookup(events, eligible_cards, "card_id", "left")
            self._table("cold").upsert(
                flagged_events.where("retires").select(*EVENT_FIELDS), version
            )
            retired_events = self._table("cold").read(before=version + 1)
            self._table("carried_cycles").upsert(cycle_times(retired_events), version)
            self._table("carried_hours").upsert(
                _aggregate_by_hour(retired_events, "retired"), version
            )
            active_events = flagged_events.where(~has_fields("retires")).select(
                *EVENT_FIELDS
            )
            self._table("history").upsert(active_events, version + 1)

    def events(self) -> DataFrame:
        """Return the events of active cards."""
        return self._table("history").read()

    def cold_events(self) -> DataFrame:
        """Return the unmodified events of retired cards."""
        return self._of_all_runs("cold")

    def hourly_figures(self) -> DataFrame:
        """Return hourly `kept` and `retired` event counts and metrics across both tiers.

        Cold events are not scanned. Null timestamps form a separate row with null metrics.
        """
        active_cycles = weighted_cycles(self.events(), done_by=HOUR).select(
            "done_in", "weight"
        )
        retired_cycles = self._of_all_runs("carried_cycles").select(
            to_period_index("done_at", HOUR), F.lit(1)
        )
        count_cols = "kept", "retired", "completed", "cycles", "net"

        def null_if_no_hour(value: Column, name: str) -> Column:
            return F.when(has_fields("hour"), value).alias(name)

        return (
            _aggregate_by_hour(self.events(), "kept")
            .unionByName(self._of_all_runs("carried_hours"), allowMissingColumns=True)
            .unionByName(
                active_cycles.union(retired_cycles).toDF("hour", "cycles"),
                allowMissingColumns=True,
            )
            .groupBy("hour")
            .agg(*(total(name).alias(name) for name in count_cols))
            .select(
                period_start("hour", HOUR).alias("window_start"),
                "kept",
                "retired",
                null_if_no_hour(F.col("completed"), "completed"),
                null_if_no_hour(F.col("cycles"), "cycles"),
                null_if_no_hour(
                    F.sum(F.when(has_fields("hour"), F.col("net"))).over(
                        so_far("hour")
                    ),
                    "wip",
                ),
            )
        )

    def _runs(self) -> int:
        num_versions = self._table("history").next_version()
        if not num_versions:
            raise ValueError(f"{self.path} holds no history yet")
        return num_versions - 1

    def _of_all_runs(self, name: str) -> DataFrame:
        return self._table(name).read_versions(range(self._runs()))

    def _table(self, name: str) -> UpsertTable:
        return UpsertTable(self.spark, f"{self.path}/{name}", _SCHEMAS[name], keys=[])


def _aggregate_by_hour(events: DataFrame, count_col: str) -> DataFrame:
    return events.groupBy(to_period_index("ts", HOUR).alias("hour")).agg(
        F.count("*").alias(count_col),
        F.count_if(is_type(CARD_DONE)).alias("completed"),
        (F.count_if(enters_status(DOING)) - F.count_if(enters_status(DONE))).alias(
            "net"
        ),
    )
