"""Helpers for DataFrame size estimates and shuffle partitioning."""

from pyspark.sql import DataFrame, SparkSession


def shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's configured number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def fits_broadcast(rows: DataFrame) -> bool:
    """Whether the estimated size is within `spark.sql.autoBroadcastJoinThreshold`."""
    threshold = (
        rows.sparkSession._jsparkSession.sessionState()
        .conf()
        .autoBroadcastJoinThreshold()
    )
    return rows._jdf.queryExecution().optimizedPlan().stats().sizeInBytes() <= threshold


def spread_by(rows: DataFrame, *keys: str) -> DataFrame:
    """Repartition by `keys` without AQE coalescing, for small but compute-heavy data."""
    return rows.repartition(shuffle_partitions(rows.sparkSession), *keys)
