"""Command-line interface. Each command runs one job on the session configured by `spark-submit`."""

from collections.abc import Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import SparkSession

from flowgauge.cli.options import build_parser


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the arguments and run the selected command."""
    args = build_parser().parse_args(argv)
    try:
        args.run(SparkSession.builder.appName("flowgauge").getOrCreate(), args)
    except (AnalysisException, ValueError) as error:
        raise SystemExit(f"flowgauge: {error}") from error
