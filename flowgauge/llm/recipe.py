"""Production settings for the corpus operators, shared by the queries and the pipeline."""

from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from flowgauge.llm import tables


class ClassifierConfig(NamedTuple):
    """Label column, holdout split and decision threshold for a binary classifier."""

    label: str
    folds: int
    held_out_fold: int
    threshold: float

    def is_held_out(self) -> Column:
        """Return whether the row's `doc_id` is in the held-out fold; false for a null id."""
        return (F.crc32(F.col("doc_id").cast("string")) % self.folds).eqNullSafe(
            self.held_out_fold
        )

    def training_labels(self, spark: SparkSession, data_dir: str) -> DataFrame:
        """Read the labels, excluding the held-out fold."""
        return tables.labels(spark, data_dir, self.label).where(~self.is_held_out())


QUALITY = ClassifierConfig("quality", folds=3, held_out_fold=1, threshold=0.5)
TOXICITY = ClassifierConfig("toxic", folds=4, held_out_fold=2, threshold=0.3)

COPY_TO_KEEP = "largest"
SIMHASH = {"shingle_words": 3, "max_distance": 3}
BENCHMARK_WINDOW_WORDS = 10

TOKENIZER_FILE = "byte_bpe_50k.json"
PACKING = {"end_id": 1, "window": 2048}
SHARD_WEIGHTS = (1.0,) * 40
