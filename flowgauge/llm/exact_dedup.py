"""Sort-based exact deduplication on the full text, using only built-in DataFrame functions."""

from collections.abc import Callable
from typing import Literal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from flowgauge.llm.common.documents import ascii_lower, select_keyed_text
from flowgauge.scale.sizes import shuffle_partitions
from flowgauge.sources.files import materialize

_SPLITTER_BYTES = 16
_SAMPLES_PER_RANGE = 32
_MAX_SAMPLES = 500_000
_SAMPLE_SEED = 11


def exact_duplicates(
    docs: DataFrame,
    *,
    normalise: Callable[[Column], Column] = ascii_lower,
    keep: Literal["smallest", "largest"] = "smallest",
) -> DataFrame:
    """Group exact duplicates and select one document to keep from each group.

    The normalised bytes are range-partitioned on sampled splitters, Spark's external sort makes
    duplicates adjacent, and each text is compared in full with the previous row. Equality never
    relies on a hash. Splitters may fall inside a group, so heavily duplicated texts are spread
    across many tasks. Runs on a partition boundary (at most two per range) are then compared in
    full again.

    Returns `doc_id, keep_id, group_size, kept, text_sha256, doc` for every row. Exactly one row per
    group is `kept`, even among identical rows, and `group_size` is the row count. Null and empty
    texts form one group. A null ID is kept only if its group has no non-null ID.
    """
    if keep not in ("smallest", "largest"):
        raise ValueError("keep must be 'smallest' or 'largest'")
    corpus = select_keyed_text(docs)
    splitters = _sample_splitters(corpus, normalise)
    sorted_runs = _runs(
        _partition_by_range(_with_range_key(corpus, normalise), splitters), keep
    )
    runs = materialize(sorted_runs, "content-runs")

    content_window = Window.partitionBy("border_content")
    boundary_groups = runs.where(F.col("border_content").isNotNull()).select(
        "head",
        F.min("head").over(content_window).alias("group_head"),
        F.sum("run_size").over(content_window).alias("group_size"),
    )
    canonical = F.coalesce("group_head", "head")
    return runs.join(F.broadcast(boundary_groups), "head", "left").select(
        "doc.doc_id",
        canonical["doc"]["doc_id"].alias("keep_id"),
        F.coalesce("group_size", "run_size").alias("group_size"),
        (F.col("starts_run") & (F.col("head") == canonical)).alias("kept"),
        "text_sha256",
        "doc",
    )


def _with_range_key(
    corpus: DataFrame, normalise: Callable[[Column], Column]
) -> DataFrame:
    """Add the compact key used to sample splitters and assign range partitions.

    The key orders texts by byte prefix. A digest distributes distinct texts that share a prefix,
    and a document hash acts as a salt to distribute duplicates of the same text.
    """
    prefix = F.hex(F.substring("content", 1, _SPLITTER_BYTES))
    return (
        corpus.select("doc", normalise(F.col("text")).cast("binary").alias("content"))
        .withColumn("text_sha256", F.sha2("content", 256))
        .withColumn("text_address", F.concat_ws("-", prefix, "text_sha256"))
        .withColumn(
            "address", F.concat_ws("-", "text_address", F.hex(F.xxhash64("doc")))
        )
    )


def _sample_splitters(
    corpus: DataFrame, normalise: Callable[[Column], Column]
) -> list[str]:
    num_partitions = shuffle_partitions(corpus.sparkSession)
    sample_size = min(num_partitions * _SAMPLES_PER_RANGE, _MAX_SAMPLES)
    sample = corpus.sample(sample_size / max(corpus.count(), sample_size), _SAMPLE_SEED)
    keys = sorted(
        row[0] for row in _with_range_key(sample, normalise).select("address").collect()
    )
    return sorted(
        {
            keys[len(keys) * i // num_partitions]
            for i in range(1, num_partitions)
            if keys
        }
    )


def _partition_by_range(df: DataFrame, splitters: list[str]) -> DataFrame:
    """Range-partition the rows using a binary search over the splitters."""
    bounds = F.array_remove(F.split(F.lit(" ".join(splitters)), " "), "")
    steps = F.lit([2**bit for bit in range(len(splitters).bit_length(), -1, -1)])

    def advance_search(index: Column, step: Column) -> Column:
        should_advance = F.get(bounds, index + step - 1) <= F.col("address")
        return F.when(should_advance, index + step).otherwise(index)

    def matches_splitter(index: Column) -> Column:
        return F.get(bounds, index).startswith(F.col("text_address"))

    return (
        df.withColumn("range", F.aggregate(steps, F.lit(0), advance_search))
        .withColumn(
            "at_border",
            matches_splitter(F.col("range") - 1) | matches_splitter(F.col("range")),
        )
        .drop("address", "text_address")
        .repartitionById(len(splitters) + 1, "range")
    )


def _runs(df: DataFrame, keep: str) -> DataFrame:
    """Annotate each row with the first row (`head`) and size of its duplicate run in its range."""
    doc_id = F.col("doc.doc_id")
    rank = (doc_id if keep == "smallest" else F.bitwise_not(doc_id)).alias("rank")
    content_window = Window.partitionBy("range").orderBy("content", "claim")
    cumulative_window = (
        Window.partitionBy("range")
        .orderBy("place")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    starts_run = F.col("starts_run")
    return (
        df.withColumn("claim", F.struct("doc.unnamed", rank, "doc", "range"))
        .select(
            "*",
            F.row_number().over(content_window).alias("place"),
            (~F.col("content").eqNullSafe(F.lag("content").over(content_window))).alias(
                "starts_run"
            ),
        )
        .withColumn(
            "border_content", F.when(starts_run & F.col("at_border"), F.col("content"))
        )
        .withColumn(
            "head",
            F.last(F.when(starts_run, F.col("claim")), True).over(cumulative_window),
        )
        .withColumn("run_size", F.count("*").over(Window.partitionBy("range", "head")))
        .select(
            "doc", "text_sha256", "starts_run", "head", "run_size", "border_content"
        )
    )
