"""Argument parsers for the CLI commands."""

from argparse import SUPPRESS, ArgumentParser
from collections.abc import Callable
from datetime import UTC, datetime

from flowgauge import model
from flowgauge.cli import commands
from flowgauge.jobs.compaction import RECORDS_PER_FILE
from flowgauge.plans.catalog import QUERIES
from flowgauge.sources.topic import StartPosition


def build_parser() -> ArgumentParser:
    """Build the CLI parser, which stores the selected command's handler in `args.run`."""
    parser = ArgumentParser(
        prog="flowgauge", description="Flow metrics for work boards."
    )
    subparsers = parser.add_subparsers(required=True, metavar="command")
    for handler, parents in _build_command_parsers().items():
        name = handler.__name__.replace("_", "-")
        summary = handler.__doc__
        subparser = subparsers.add_parser(
            name, parents=parents, help=summary, description=summary
        )
        subparser.set_defaults(run=handler)
    return parser


def start_position(text: str) -> StartPosition:
    """Parse the value of `--start`."""
    return text if text in ("earliest", "latest") else instant(text)


def instant(text: str) -> datetime:
    """Parse an ISO-8601 date or timestamp, assuming UTC if it has no offset."""
    timestamp = datetime.fromisoformat(text)
    return timestamp if timestamp.tzinfo else timestamp.replace(tzinfo=UTC)


def _build_command_parsers() -> dict[Callable, list[ArgumentParser]]:
    topic = _build_topic_parser()
    consumer = _build_consumer_parser()
    events = _build_option_parser(
        "--events", required=True, help="Parquet file or folder of events"
    )
    history = _build_option_parser(
        "--history", required=True, help="Parquet folder of events to add to"
    )
    checkpoint = _build_option_parser(
        "--checkpoint", required=True, help="folder for the job's progress"
    )
    out = _build_option_parser("--out", required=True, help="output folder")
    out_or_console = _build_option_parser(
        "--out", help="output folder; without it, results are printed"
    )
    sla_minutes = _build_option_parser(
        "--sla-minutes", type=float, help="also report the share within this target"
    )
    drain = _build_option_parser(
        "--drain", action="store_true", help="stop once the input has been handled"
    )
    resume = _build_option_parser(
        "--resume", action="store_true", help="skip what is on the topic already"
    )
    with_throughput = _build_option_parser(
        "--with-throughput", action="store_true", help="also store hourly throughput"
    )
    cutoff = _build_option_parser(
        "--cutoff", type=instant, required=True, help="an ISO-8601 date or time"
    )
    throughput = _build_option_parser(
        "--throughput", required=True, help="the output folder of consume"
    )
    metrics_dir = _build_option_parser(
        "--metrics-dir", required=True, help="the output folder of snapshot"
    )
    as_json = _build_option_parser(
        "--json", action="store_true", help="print JSON instead of text"
    )
    cards = _build_option_parser(
        "--cards", required=True, help="Parquet table of the cards that still exist"
    )
    return {
        commands.publish: [events, topic, resume],
        commands.replay: [events, topic, checkpoint, drain],
        commands.consume: [topic, out_or_console, consumer, drain],
        commands.live: [_build_streaming_parser(), topic, out, consumer, drain],
        commands.snapshot: [events, out, with_throughput],
        commands.report: [metrics_dir, as_json, throughput, sla_minutes],
        commands.end_to_end: [topic, out, sla_minutes],
        commands.validate: [topic, out],
        commands.dedupe: [events, out],
        commands.merge: [topic, history],
        commands.backfill: [events, topic, out],
        commands.refresh: [events, topic, out],
        commands.periods: [events, topic, out],
        commands.retire: [events, out, cutoff],
        commands.purge: [events, metrics_dir, cards, out],
        commands.compact: [_build_compact_parser()],
        commands.reconcile: [events, throughput, out_or_console],
        commands.query: [_build_query_parser(), out_or_console],
    }


def _build_option_parser(name: str, **kwargs) -> ArgumentParser:
    parser = ArgumentParser(add_help=False)
    parser.add_argument(name, **kwargs)
    return parser


def _build_topic_parser() -> ArgumentParser:
    parser = _build_option_parser(
        "--topic", default=model.DEFAULT_TOPIC, help="default: %(default)s"
    )
    transport = parser.add_mutually_exclusive_group(required=True)
    transport.add_argument(
        "--bootstrap", help="Kafka brokers, as host:port[,host:port]"
    )
    transport.add_argument(
        "--folder", help="Parquet records that stand in for a broker"
    )
    parser.add_argument(
        "--kafka-option",
        nargs=2,
        action="append",
        default=[],
        metavar=("NAME", "VALUE"),
        help="an option of Spark's Kafka connector; may be repeated",
    )
    return parser


def _build_consumer_parser() -> ArgumentParser:
    parser = _build_option_parser(
        "--checkpoint", help="default: _checkpoint under the output folder"
    )
    parser.add_argument(
        "--start",
        type=start_position,
        default="latest",
        help="where the first run begins: latest (the default), earliest or an ISO-8601 time",
    )
    parser.add_argument(
        "--interval-seconds", type=int, default=0, help="time between batches"
    )
    parser.add_argument(
        "--window", default=model.DEFAULT_WINDOW, help="default: %(default)s"
    )
    parser.add_argument(
        "--lateness-minutes",
        type=int,
        default=model.DEFAULT_LATENESS_MINUTES,
        help="how late an event may be; default: %(default)s",
    )
    return parser


def _build_streaming_parser() -> ArgumentParser:
    parser = _build_option_parser(
        "job",
        choices=commands.STREAMING_JOBS,
        metavar="job",
        help="one of: %(choices)s",
    )
    parser.add_argument(
        "--by-week", action="store_true", help="work off a backlog week by week"
    )
    parser.add_argument("--cards", help="Parquet table of cards, for board-throughput")
    parser.add_argument(
        "--sla-minutes",
        type=int,
        default=model.DEFAULT_TARGET_MINUTES,
        help="the target of cycle-percentiles and sla-alerts; default: %(default)s",
    )
    return parser


def _build_compact_parser() -> ArgumentParser:
    parser = _build_option_parser(
        "--archive", required=True, help="the output folder of live archive"
    )
    parser.add_argument(
        "--records-per-file",
        type=int,
        default=RECORDS_PER_FILE,
        help="default: %(default)s",
    )
    return parser


def _build_query_parser() -> ArgumentParser:
    parser = _build_option_parser(
        "name", choices=QUERIES, metavar="name", help="one of: %(choices)s"
    )
    parser.add_argument("--data", required=True, help="folder of input tables")
    settings = parser.add_argument_group(
        "settings of some queries", argument_default=SUPPRESS
    )
    settings.add_argument(
        "--cutoff", type=instant, help="learn from or retire what came before"
    )
    settings.add_argument(
        "--first-start", type=instant, help="the end of the backlog to skip"
    )
    settings.add_argument(
        "--window", help="the length of a throughput window, such as '1 day'"
    )
    settings.add_argument(
        "--n", type=int, help="how many of the slowest cycles to list"
    )
    settings.add_argument(
        "--targets", type=float, nargs="+", help="cycle-time targets in minutes"
    )
    return parser
