"""CLI entry point. Run with `python -m flowgauge` or pass this file to `spark-submit`."""

from flowgauge.cli import main

if __name__ == "__main__":
    main()
