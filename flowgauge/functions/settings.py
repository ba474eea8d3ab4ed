"""Temporary Spark configuration overrides scoped to individual queries."""

import threading
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession

_SETTINGS_LOCK = threading.RLock()


@contextmanager
def query_setting(spark: SparkSession, name: str, value: str) -> Iterator[None]:
    """Override a setting for queries started in the block. Each query keeps its own copy."""
    with _SETTINGS_LOCK:
        previous_value = spark.conf.get(name, None)
        spark.conf.set(name, value)
        try:
            yield
        finally:
            if previous_value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, previous_value)
