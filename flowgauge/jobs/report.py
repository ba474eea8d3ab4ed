"""Build the flow report from stored metrics only and render it as JSON or text."""

import json
from collections.abc import Iterable
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from flowgauge.jobs.snapshots import read_cycle_times, read_throughput, read_wip
from flowgauge.operators.summaries import flow_report

_STATISTIC_LABELS = {
    "cards": "cards",
    "avg_minutes": "mean",
    "median_minutes": "median",
    "p85_minutes": "p85",
    "p95_minutes": "p95",
    "max_minutes": "max",
}
_TOP_LEVEL_FIELDS = ("total_completed", "current_wip", "slowest_cards")
_SLA_FIELDS = ("target_minutes", "attainment_pct")


def build_report_from_storage(
    spark: SparkSession,
    metrics_dir: str,
    throughput_dir: str,
    target_minutes: float | None = None,
) -> DataFrame:
    """Build a single-row report from the three metric tables, any of which may be empty."""
    return flow_report(
        read_cycle_times(spark, metrics_dir),
        read_throughput(spark, throughput_dir),
        read_wip(spark, metrics_dir),
        target_minutes,
    )


def report_to_dict(report: DataFrame) -> dict[str, Any]:
    """Collect the report into a nested dict. `sla` is included only if a target was set."""
    metrics = report.first().asDict(recursive=True)

    def select_fields(names: Iterable[str]) -> dict[str, Any]:
        return {name: metrics[name] for name in names if name in metrics}

    sla = select_fields(_SLA_FIELDS)
    document = {
        "cycle_time_minutes": select_fields(_STATISTIC_LABELS),
        **select_fields(_TOP_LEVEL_FIELDS),
    }
    return {**document, "sla": sla} if sla else document


def as_json(report: DataFrame) -> str:
    """Serialize the report as a JSON document, including null statistics."""
    return json.dumps(report_to_dict(report))


def as_text(report: DataFrame) -> str:
    """Format the report as human-readable text."""
    document = report_to_dict(report)
    flow = {
        "total completed": document["total_completed"],
        "current WIP": document["current_wip"],
    }
    if sla := document.get("sla"):
        flow[f"within {sla['target_minutes']:g} min"] = f"{sla['attainment_pct']}%"
    statistics = document["cycle_time_minutes"].items()
    sections = {
        "Flow": flow.items(),
        "Cycle time in minutes": [
            (_STATISTIC_LABELS[name], value) for name, value in statistics
        ],
        "Slowest cards in minutes": [
            tuple(card.values()) for card in document["slowest_cards"]
        ],
    }
    lines = []
    for heading, entries in sections.items():
        lines += [
            heading,
            *(f"  {name:<18} {_format_value(value)}" for name, value in entries),
        ]
    return "\n".join(lines)


def _format_value(value: float | str | None) -> str:
    if value is None:
        return "-"
    return str(round(value, 2) if isinstance(value, float) else value)
