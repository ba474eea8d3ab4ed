"""Tests for BM25 search against brute-force scoring. All terms and weights are synthetic."""

import math
import tracemalloc
from collections import Counter
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark import TaskContext
from pyspark.accumulators import AddingAccumulatorParam

from flowgauge.functions.settings import query_setting
from flowgauge.llm import bm25, retrieval
from flowgauge.llm.bm25 import InvertedIndex
from flowgauge.llm.common import arrays
from flowgauge.llm.retrieval import find_top_neighbours


def generate_weighted_bags(count):
    """Generate bags of common and rare terms with log-uniform weights, including empty and duplicate bags."""
    rng = np.random.default_rng(1)
    bags = [
        np.unique(rng.zipf(1.3, size).astype(np.uint32))
        for size in np.arange(count) % 90
    ]
    weights = [(2 ** rng.uniform(-24, 5, len(bag))).astype(np.float16) for bag in bags]
    return bags + bags[50:51] * 40, weights + weights[50:51] * 40


def compute_reference_scores(queries, bags, weights):
    doc_vectors = [
        dict(zip(bag.tolist(), bag_weights.tolist()))
        for bag, bag_weights in zip(bags, weights)
    ]
    query_terms = [query.tolist() for query in queries]
    scores = [
        [math.fsum(vector.get(term, 0) for term in query) for query in query_terms]
        for vector in doc_vectors
    ]
    return np.float32(scores)


def test_reused_index_matches_reference_scores_on_every_shard():
    bags, weights = generate_weighted_bags(400)
    queries = bags[:300]
    index = InvertedIndex(
        np.concatenate(queries), arrays.lengths_to_offsets(list(map(len, queries)))
    )
    for shard in slice(0, 1), slice(1, 290), slice(290, None):
        offsets = arrays.lengths_to_offsets(list(map(len, bags[shard])))
        score_batches = index.scores(
            np.concatenate(bags[shard]), np.concatenate(weights[shard]), offsets
        )
        actual = np.vstack([scores for _, scores in score_batches])
        assert np.array_equal(
            actual, compute_reference_scores(queries, bags[shard], weights[shard])
        )


def test_early_pruning_preserves_top_k_neighbours(spark):
    bags, weights = generate_weighted_bags(700)
    queries = bags[:130]
    is_unused = np.arange(len(bags)) % 7 > 0
    rows = [
        (row_id, 1, bags[row_id].tobytes(), weights[row_id].tobytes())
        for row_id in range(len(bags))
    ]
    docs_df = spark.createDataFrame(
        rows[::-1], "row long, size long, terms binary, weights binary"
    )
    seeds = pa.array([query.tobytes() for query in queries])
    neighbour_ids, scores = find_top_neighbours(
        docs_df,
        lambda batch: arrays.column_to_numpy(batch, "row"),
        seeds,
        is_unused,
        5,
        8000,
    )
    expected = np.where(
        is_unused, compute_reference_scores(queries, bags, weights).T, -1
    )
    assert np.array_equal(neighbour_ids, np.argsort(-expected, kind="stable")[:, :5])
    assert np.array_equal(scores, np.take_along_axis(expected, neighbour_ids, 1))


def test_peak_driver_memory_is_under_twice_the_result_size(spark):
    terms, num_docs = np.uint32([7]).tobytes(), 300
    rows = [
        (row_id, 1, terms, np.float16([num_docs - row_id]).tobytes())
        for row_id in range(num_docs)
    ]
    docs_df = spark.createDataFrame(
        rows, "row long, size long, terms binary, weights binary"
    )
    seeds = pa.array([terms] * 8000)
    is_unused = np.ones(num_docs, bool)
    tracemalloc.start()
    try:
        neighbour_ids, scores = find_top_neighbours(
            docs_df,
            lambda batch: arrays.column_to_numpy(batch, "row"),
            seeds,
            is_unused,
            256,
            2**20,
        )
        peak_bytes = tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()
    assert np.array_equal(neighbour_ids, np.tile(np.arange(256), (8000, 1)))
    assert np.array_equal(scores, num_docs - neighbour_ids)
    assert peak_bytes < 2 * (neighbour_ids.nbytes + scores.nbytes)


@pytest.mark.parametrize("cuts", [[1], [100, 101, 250]])
def test_topic_partitioning_preserves_scores(cuts):
    bags, weights = generate_weighted_bags(600)
    bags = [np.where(bag % 5, bag * 3 + i % 3, bag * 3) for i, bag in enumerate(bags)]
    queries = bags[0:300:3] + bags[1:300:3] + bags[2:300:3]
    index = InvertedIndex(
        np.concatenate(queries),
        arrays.lengths_to_offsets(list(map(len, queries))),
        cuts,
    )
    offsets = arrays.lengths_to_offsets(list(map(len, bags)))
    doc_indices, scores = zip(
        *index.scores(np.concatenate(bags), np.concatenate(weights), offsets)
    )
    actual = np.vstack(scores)[np.argsort(np.concatenate(doc_indices))]
    assert np.array_equal(actual, compute_reference_scores(queries, bags, weights))


def test_terms_frequent_in_multiple_topics_skip_per_posting_accumulation(monkeypatch):
    rng = np.random.default_rng(3)
    terms = np.arange(90, dtype=np.uint32)
    topic_term_probs = [np.where(terms % 3 == topic, 0.003, 0.5) for topic in range(3)]
    bags = [
        terms[rng.random(90) < term_probs]
        for term_probs in topic_term_probs
        for _ in range(300)
    ]
    weights = [rng.uniform(0.1, 9, len(bag)).astype(np.float16) for bag in bags]
    offsets = arrays.lengths_to_offsets(list(map(len, bags)))
    index = InvertedIndex(np.concatenate(bags), offsets, [300, 600])
    posting_counts = []
    original_portions = arrays.portions

    def portions_spy(postings, limit):
        posting_counts.append(postings.sum())
        return original_portions(postings, limit)

    monkeypatch.setattr(arrays, "portions", portions_spy)
    doc_indices, scores = zip(
        *index.scores(np.concatenate(bags), np.concatenate(weights), offsets)
    )
    actual = np.vstack(scores)[np.argsort(np.concatenate(doc_indices))]
    assert np.array_equal(
        actual[::5], compute_reference_scores(bags, bags[::5], weights[::5])
    )
    assert (
        0
        < sum(posting_counts)
        < 0.01 * np.square(np.bincount(np.concatenate(bags))).sum()
    )


def test_assigns_one_topic_per_vocabulary():
    rng = np.random.default_rng(2)
    languages = rng.choice(3, 900, p=[0.4, 0.3, 0.3])
    terms = np.concatenate(
        [rng.choice(60, 30, replace=False) + 50 * language for language in languages]
    )
    topics = bm25.assign_topics(terms.astype(np.uint32), np.arange(901) * 30)
    assert len(set(topics)) == len(set(zip(topics, languages))) == 3


def test_tied_scores_for_one_seed_do_not_rerank_other_seeds():
    top_k = retrieval._TopKHits(seeds=2, depth=4)
    top_k.offer(np.float32([[0, 1 + i] for i in range(16)]), np.arange(1000, 1016))
    top_k.offer(np.float32([[0, 99]]), np.array([2000]))
    hits_before = top_k._hits[1].copy()
    for start in range(900, -1, -100):
        top_k.offer(np.zeros((100, 2), np.float32), np.arange(start, start + 100))
    assert np.array_equal(top_k._hits[1], hits_before)
    neighbour_ids = ~np.sort(top_k.trimmed())[:, ::-1].astype(np.uint32)
    assert neighbour_ids.tolist() == [[0, 1, 2, 3], [2000, 1015, 1014, 1013]]


@pytest.mark.parametrize("partition_bytes", ["1000", "16m"])
def test_balances_files_across_tasks(spark, tmp_path, partition_bytes):
    num_tasks = spark.sparkContext.defaultParallelism
    terms = np.uint32([7]).tobytes()
    weights = np.float16([1]).tobytes()
    for row_id in range(6 * num_tasks):
        columns = {"row": [row_id], "size": [1], "terms": [terms], "weights": [weights]}
        pq.write_table(pa.table(columns), tmp_path / f"{row_id}.parquet")
    scanned_rows = spark.sparkContext.accumulator([], AddingAccumulatorParam([]))

    def track_row_ids(batch):
        scanned_rows.add(
            [
                (TaskContext.get().partitionId(), row_id)
                for row_id in batch["row"].to_pylist()
            ]
        )
        return arrays.column_to_numpy(batch, "row")

    docs_df = spark.read.parquet(str(tmp_path))
    is_unused = np.ones(6 * num_tasks, bool)
    open_cost = spark.conf.get("spark.sql.files.openCostInBytes")
    with query_setting(spark, "spark.sql.files.maxPartitionBytes", partition_bytes):
        neighbour_ids, _ = find_top_neighbours(
            docs_df, track_row_ids, pa.array([terms]), is_unused, 3, 8000
        )
        assert spark.conf.get("spark.sql.files.maxPartitionBytes") == partition_bytes
    assert neighbour_ids.tolist() == [[0, 1, 2]]
    assert Counter(task for task, _ in set(scanned_rows.value)) == dict.fromkeys(
        range(num_tasks), 6
    )
    assert spark.conf.get("spark.sql.files.openCostInBytes") == open_cost


def test_balances_documents_across_tasks_with_skewed_file_sizes(spark, tmp_path):
    num_tasks = spark.sparkContext.defaultParallelism
    input_dir = tmp_path / "100% uneven"
    offsets = arrays.lengths_to_offsets([80] * 3 * num_tasks + [20] * 4 * num_tasks)
    terms = np.random.default_rng(4).integers(
        2**32, size=(offsets[-1], 500), dtype=np.uint32
    )
    weights = np.ones(500, np.float16).tobytes()
    rows = [
        {"row": row_id, "size": 1, "terms": doc_terms.tobytes(), "weights": weights}
        for row_id, doc_terms in enumerate(terms)
    ]
    input_dir.mkdir()
    for start, end in pairwise(offsets):
        file_table = pa.Table.from_pylist(rows[start:end])
        pq.write_table(
            file_table, input_dir / f"{start}.parquet", write_statistics=False
        )
    scanned_rows = spark.sparkContext.accumulator([], AddingAccumulatorParam([]))

    def track_row_ids(batch):
        scanned_rows.add(
            [
                (TaskContext.get().partitionId(), row_id)
                for row_id in batch["row"].to_pylist()
            ]
        )
        return arrays.column_to_numpy(batch, "row")

    docs_df = spark.read.parquet(str(input_dir))
    is_unused = np.ones(len(rows), bool)
    seeds = pa.array([rows[7]["terms"]])
    neighbour_ids, _ = find_top_neighbours(
        docs_df, track_row_ids, seeds, is_unused, 1, 2**20
    )
    docs_per_task = Counter(task for task, _ in set(scanned_rows.value))
    assert neighbour_ids.tolist() == [[7]] and docs_per_task.total() == len(rows)
    assert max(docs_per_task.values()) <= 1.1 * len(rows) / num_tasks


def test_coalescing_input_files_does_not_coalesce_result_partitions(
    spark, tmp_path, monkeypatch
):
    num_tasks = spark.sparkContext.defaultParallelism
    terms = np.random.default_rng(5).integers(2**32, size=10_000, dtype=np.uint32)
    bag = {
        "terms": [terms.tobytes()],
        "weights": [np.ones(len(terms), np.float16).tobytes()],
    }
    for row_id in range(num_tasks):
        pq.write_table(
            pa.table({"row": [row_id], "size": [1], **bag}),
            tmp_path / f"{row_id}.parquet",
        )
    docs_df = spark.read.parquet(str(tmp_path))
    partition_counts = []
    original_to_local_iterator = type(docs_df).toLocalIterator

    def to_local_iterator_spy(df, **kwargs):
        partition_counts.append(df.rdd.getNumPartitions())
        return original_to_local_iterator(df, **kwargs)

    monkeypatch.setattr(type(docs_df), "toLocalIterator", to_local_iterator_spy)
    seeds = pa.array([terms[:1].tobytes()] * 128 * num_tasks)
    is_unused = np.ones(num_tasks, bool)
    find_top_neighbours(
        docs_df,
        lambda batch: arrays.column_to_numpy(batch, "row"),
        seeds,
        is_unused,
        1,
        8000,
    )
    assert partition_counts == [num_tasks]
