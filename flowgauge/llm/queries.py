"""Queries that run each corpus operator with its production settings on a data directory."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flowgauge.llm import recipe, tables
from flowgauge.llm.decontamination import find_contamination
from flowgauge.llm.exact_dedup import exact_duplicates
from flowgauge.llm.line_dedup import deduplicate_lines
from flowgauge.llm.packing import pack_by_retrieval
from flowgauge.llm.passage_dedup import deduplicate_passages
from flowgauge.llm.quality import classify_quality
from flowgauge.llm.sharding import assign_shards, rendezvous_shard
from flowgauge.llm.simhash import near_duplicates
from flowgauge.llm.tokenizing import read_tokenizer
from flowgauge.llm.toxicity import fit_toxicity, score_toxicity

EXACT_COPIES_SQL = """
WITH folded AS (
    SELECT doc_id, translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ',
                                                 'abcdefghijklmnopqrstuvwxyz') AS content
    FROM documents)
SELECT doc_id, max(doc_id) OVER same AS keep_id, count(*) OVER same AS group_size,
       doc_id = max(doc_id) OVER same AS kept, sha256(content) AS text_sha256
FROM folded WINDOW same AS (PARTITION BY content)
"""

BENCHMARK_OVERLAP_SQL = r"""
WITH texts AS (
    SELECT false AS is_item, doc_id AS id, text FROM documents
    UNION ALL SELECT true, item_id, text FROM benchmark),
worded AS (
    SELECT is_item, id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words
    FROM texts),
widths AS (
    SELECT DISTINCT least(len(words), 10) AS width FROM worded WHERE is_item AND words <> []),
windows AS (
    SELECT is_item, id, width, unnest(range(len(words) - width + 1)) AS first_word,
           unnest([array_to_string(words[i + 1 : i + width], ' ')
                   FOR i IN range(len(words) - width + 1)]) AS phrase
    FROM worded, widths WHERE NOT is_item OR width = least(len(words), 10)),
hits AS (
    SELECT d.id, i.id::VARCHAR AS item, unnest(range(d.first_word, d.first_word + d.width)) AS word
    FROM windows d JOIN windows i USING (phrase) WHERE i.is_item AND NOT d.is_item)
SELECT id AS doc_id, any_value(len(words)) AS n_words, count(DISTINCT word) AS n_hit,
       count(DISTINCT item) AS n_items,
       sha256(coalesce(string_agg(DISTINCT item, ',' ORDER BY item), '')) AS items_sha256,
       count(word) > 0 AS contaminated
FROM worded LEFT JOIN hits USING (id) WHERE NOT is_item GROUP BY id
"""


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document chunk's position in the packed training sequences and its checksum."""
    tokenizer = read_tokenizer(recipe.TOKENIZER_FILE)
    chunks = pack_by_retrieval(
        tables.documents(spark, data_dir), tokenizer, **recipe.PACKING
    )
    return chunks.select(
        *(
            "doc_id",
            "start",
            "length",
            F.crc32("token_ids").alias("ids_crc32"),
            "doc_tokens",
        ),
        *("sequence_id", "offset", "seed_id", "relevance"),
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's probability of being high quality, training without held-out labels."""
    config = recipe.QUALITY
    docs = tables.documents(spark, data_dir)
    labels = config.training_labels(spark, data_dir)
    scores = classify_quality(docs, labels, threshold=config.threshold)
    held_out = config.is_held_out().alias("held_out")
    return scores.select("doc_id", held_out, "score", "predicted", "log_odds")


def deduplicated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document with near-duplicates of earlier lines removed."""
    return deduplicate_lines(tables.documents(spark, data_dir)).drop("doc")


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's probability of being toxic and its offending sentences."""
    config = recipe.TOXICITY
    docs = tables.documents(spark, data_dir)
    model = fit_toxicity(docs, config.training_labels(spark, data_dir))
    scores = score_toxicity(docs, model, threshold=config.threshold)
    held_out = config.is_held_out().alias("held_out")
    return scores.select(
        "doc_id", held_out, "score", "predicted", "n_sentences", "offending"
    )


def exact_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group exact duplicates, ignoring ASCII case, and flag the document to keep in each group."""
    return exact_duplicates(
        tables.documents(spark, data_dir), keep=recipe.COPY_TO_KEEP
    ).drop("doc")


def near_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash fingerprint and near-duplicate cluster."""
    return near_duplicates(tables.documents(spark, data_dir), **recipe.SIMHASH).drop(
        "doc"
    )


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure each document's benchmark contamination and summarize the matching items."""
    docs = tables.documents(spark, data_dir)
    items = tables.benchmark(spark, data_dir)
    return find_contamination(
        docs, items, window_words=recipe.BENCHMARK_WINDOW_WORDS
    ).select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("item_ids").cast("long").alias("n_items"),
        F.sha2(F.array_join("item_ids", ","), 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
    )


def shard_layout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's shard and slot, plus its shard after one more shard is added."""
    text = F.coalesce("text", F.lit(""))
    records = tables.documents(spark, data_dir).select(
        "doc_id",
        (F.octet_length(text).cast("long") + 16).alias("size"),
        F.crc32(text).alias("text_crc32"),
        F.lit("key").alias("law"),
    )
    rebalanced_shard = rendezvous_shard(F.col("doc_id"), (*recipe.SHARD_WEIGHTS, 1.0))
    return assign_shards(records, recipe.SHARD_WEIGHTS).withColumn(
        "grown_shard", rebalanced_shard
    )


def deduplicated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document without the long passages that occur earlier in the corpus."""
    return deduplicate_passages(tables.documents(spark, data_dir)).drop("doc")
