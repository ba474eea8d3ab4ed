"""Readers for the corpus tables, each a Parquet file or directory at `<data_dir>/<name>.parquet`."""

from pyspark.sql import DataFrame, SparkSession


def documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the corpus: `doc_id`, `text` and any additional columns."""
    return spark.read.parquet(f"{data_dir}/documents.parquet")


def labels(spark: SparkSession, data_dir: str, label_col: str) -> DataFrame:
    """Read `doc_id, label` for the labelled documents from `label_col`, e.g. `quality` or `toxic`."""
    df = spark.read.parquet(f"{data_dir}/labels.parquet")
    return df.select("doc_id", df[label_col].alias("label"))


def benchmark(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the benchmark items that must be excluded from the training data: `item_id, text`."""
    return spark.read.parquet(f"{data_dir}/benchmark.parquet")
