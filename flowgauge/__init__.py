"""Flow metrics and forecasts for work boards, on Apache Spark."""

__version__ = "0.1.0"
