"""Exact BM25 search of a whole corpus, for many seed documents at once."""

from bisect import bisect_left
from collections.abc import Callable, Iterable, Iterator
from contextlib import ExitStack, contextmanager

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from flowgauge.functions.settings import query_setting
from flowgauge.llm.bm25 import DOCUMENT_BATCH_SIZE, InvertedIndex, assign_topics
from flowgauge.llm.common import arrays
from flowgauge.llm.common.arrays import Batches
from flowgauge.sources.files import ScratchTables, file_sizes

_SEED_BATCH_SIZE = 128
_HIT_BATCH_SIZE = 2**17
_MAX_BATCH_BYTES = "8m"
# Per-document overhead added to the text size; limits the number of tiny documents in a shard.
_DOCUMENT_BYTES = 512
_HITS_SCHEMA = "block long, hits binary"


def find_top_neighbours(
    indexed_docs: DataFrame,
    get_doc_indices: Callable[[pa.RecordBatch], np.ndarray],
    seed_terms: pa.Array,
    is_unused: np.ndarray,
    depth: int,
    shard_bytes: int,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices and scores of each seed's top `depth` unused documents, best first.

    `indexed_docs` has columns `row, size, terms, weights`, and `get_doc_indices` maps its rows to
    indices into `is_unused`. Every seed is scored against every shard. Each task keeps a local
    top-k, and these are merged by seed. Ties go to the smaller index. Results are fetched block by
    block, so the driver needs little memory beyond the result itself.
    """
    spark = indexed_docs.sparkSession
    sc = indexed_docs.sparkSession.sparkContext
    block_offsets = [*range(0, len(seed_terms), _SEED_BATCH_SIZE), len(seed_terms)]
    broadcast_inputs = sc.broadcast((seed_terms, np.packbits(is_unused)))

    def search_partition(batches: Batches) -> Iterator[pa.RecordBatch]:
        seeds, unused_bitmap = broadcast_inputs.value
        index, seed_positions = _index_by_topic(seeds)
        top_k = _TopKHits(len(seeds), depth)
        is_candidate = np.unpackbits(unused_bitmap).view(bool)
        for shard in _iter_shards(
            batches, lambda batch: is_candidate[get_doc_indices(batch)], shard_bytes
        ):
            terms, term_offsets = arrays.unpack_binary_column(shard["terms"], np.uint32)
            weights = arrays.unpack_binary_column(shard["weights"], np.float16)[0]
            doc_indices = get_doc_indices(shard)
            for rows, scores in index.scores(terms, weights, term_offsets):
                top_k.offer(scores, doc_indices[rows])
        hits = top_k.trimmed()
        return _hits_to_batches(
            enumerate(
                hits[positions]
                for positions in np.split(seed_positions, block_offsets[1:-1])
            )
        )

    def merge_hits(batches: Batches) -> Iterator[pa.RecordBatch]:
        top_k_by_block = {}
        for batch in batches:
            for block, packed_hits in zip(batch["block"].to_pylist(), batch["hits"]):
                hits = np.frombuffer(packed_hits.as_py(), np.uint64)
                _merge_top_k(
                    top_k_by_block,
                    block,
                    hits.reshape(block_offsets[block + 1] - block_offsets[block], -1),
                    depth,
                )
        return _hits_to_batches(
            (block, np.sort(hits)[:, ::-1]) for block, hits in top_k_by_block.items()
        )

    postings = indexed_docs.select("row", "size", "terms", "weights")
    partial_hits = postings.coalesce(sc.defaultParallelism).mapInArrow(
        search_partition, _HITS_SCHEMA
    )
    num_partitions = min(sc.defaultParallelism, len(block_offsets) - 1)
    hits_by_block = partial_hits.repartitionById(
        num_partitions, (partial_hits["block"] % num_partitions).cast("int")
    )
    shape = len(seed_terms), min(depth, np.count_nonzero(is_unused))
    neighbours = np.empty(shape, np.uint32)
    relevances = np.empty(shape, np.float32)
    try:
        with ScratchTables() as scratch:
            with (
                _whole_file_partitioning(indexed_docs),
                query_setting(
                    spark,
                    "spark.sql.execution.arrow.maxBytesPerBatch",
                    _MAX_BATCH_BYTES,
                ),
            ):
                merged_hits = scratch.table(
                    hits_by_block.mapInArrow(merge_hits, _HITS_SCHEMA), "neighbours"
                )
            for block, packed_hits in merged_hits.toLocalIterator(
                prefetchPartitions=True
            ):
                seed_slice = slice(block_offsets[block], block_offsets[block + 1])
                hits = np.frombuffer(packed_hits, np.uint64).reshape(
                    neighbours[seed_slice].shape
                )
                neighbours[seed_slice], relevances[seed_slice] = ~hits.astype(
                    np.uint32
                ), _decode_scores(hits)
    finally:
        broadcast_inputs.destroy()
    return neighbours, relevances


class _TopKHits:
    """Running top-k hits per seed. Rows are padded with zeros, which rank below any hit."""

    def __init__(self, seeds: int, depth: int) -> None:
        self._depth = depth
        self._full = depth + depth // 2
        self._hits = np.zeros((seeds, self._full + DOCUMENT_BATCH_SIZE), np.uint64)
        self._filled = np.zeros(seeds, np.int64)
        self._floor = np.zeros(seeds, np.uint64)

    def offer(self, scores: np.ndarray, doc_indices: np.ndarray) -> None:
        """Add one row of scores per document, skipping scores known to miss the top `depth`."""
        if self._floor.any():
            flat_indices = np.flatnonzero(scores >= _decode_scores(self._floor))
            for start in range(0, len(flat_indices), _HIT_BATCH_SIZE):
                self._add(
                    flat_indices[start : start + _HIT_BATCH_SIZE], scores, doc_indices
                )
        else:
            self._add_all(scores, doc_indices)
        self._trim(self._full)

    def trimmed(self) -> np.ndarray:
        """Keep only each seed's top `depth` hits and return them in no particular order."""
        self._trim(self._depth)
        return self._hits[:, : self._filled.max()]

    def _add_all(self, scores: np.ndarray, doc_indices: np.ndarray) -> None:
        """Append every score. Only valid before the first trim, while rows have equal hit counts."""
        free_slots = slice(self._filled[0], self._filled[0] + len(doc_indices))
        for start in range(0, len(self._hits), _SEED_BATCH_SIZE):
            seed_slice = slice(start, start + _SEED_BATCH_SIZE)
            self._hits[seed_slice, free_slots] = _encode_hits(
                scores[:, seed_slice].T, doc_indices
            )
        self._filled += len(doc_indices)

    def _add(
        self, flat_indices: np.ndarray, scores: np.ndarray, doc_indices: np.ndarray
    ) -> None:
        num_seeds, width = self._hits.shape
        doc_rows = flat_indices // num_seeds
        seed_indices = flat_indices - doc_rows * num_seeds
        hits = _encode_hits(scores.take(flat_indices), doc_indices[doc_rows])
        above_threshold = np.flatnonzero(hits > self._floor[seed_indices])
        seed_indices = seed_indices[above_threshold].astype(
            np.min_scalar_type(num_seeds)
        )
        hits = hits[above_threshold[np.argsort(seed_indices, kind="stable")]]
        counts = np.bincount(seed_indices, minlength=num_seeds)
        self._hits.put(
            arrays.concat_ranges(np.arange(num_seeds) * width + self._filled, counts),
            hits,
        )
        self._filled += counts

    def _trim(self, max_hits: int) -> None:
        """Trim rows with more than `max_hits` hits to their top `depth`."""
        overfull_rows = np.flatnonzero(self._filled > max_hits)
        depth = self._depth
        for start in range(0, len(overfull_rows), _SEED_BATCH_SIZE):
            seed_indices = overfull_rows[start : start + _SEED_BATCH_SIZE]
            hits = self._hits[seed_indices]
            hits.partition(-depth)
            self._hits[seed_indices, :depth], self._hits[seed_indices, depth:] = (
                hits[:, -depth:],
                0,
            )
            self._filled[seed_indices], self._floor[seed_indices] = (
                depth,
                hits[:, -depth],
            )


@contextmanager
def _whole_file_partitioning(table: DataFrame) -> Iterator[None]:
    """Pack whole files into one size-balanced partition per core, if there are enough files.

    Without this, a scan splits large files into ranges that may contain no row group, and
    `coalesce` groups partitions by count, which gives the first tasks all the largest ones.
    """
    spark = table.sparkSession
    sizes = sorted(file_sizes(table), reverse=True)
    num_partitions = spark.sparkContext.defaultParallelism
    with ExitStack() as stack:
        if len(sizes) >= num_partitions:
            partition_bytes = _min_partition_bytes(sizes, num_partitions)
            scan_config = {
                "maxPartitionBytes": partition_bytes,
                "openCostInBytes": 0,
                "minPartitionNum": 1,
            }
            for name, value in scan_config.items():
                stack.enter_context(
                    query_setting(spark, f"spark.sql.files.{name}", str(value))
                )
        yield


def _min_partition_bytes(sizes: list[int], num_partitions: int) -> int:
    """Return the smallest partition size that fits the files, in order, into `num_partitions`."""

    def files_fit(partition_bytes: int) -> bool:
        partitions_needed, free_bytes = 1, partition_bytes
        for size in sizes:
            if size > free_bytes:
                partitions_needed = partitions_needed + 1
                free_bytes = partition_bytes
            free_bytes -= size
        return partitions_needed <= num_partitions

    return bisect_left(range(sum(sizes)), True, max(sizes), key=files_fit)


def _index_by_topic(seeds: pa.Array) -> tuple[InvertedIndex, np.ndarray]:
    """Return an inverted index of the seeds grouped by topic, and each seed's position in it."""
    topics = assign_topics(*arrays.unpack_binary_column(seeds, np.uint32))
    order = np.argsort(topics, kind="stable")
    sorted_seeds = arrays.unpack_binary_column(seeds.take(order), np.uint32)
    topic_boundaries = arrays.find_run_offsets(topics[order])[1:-1].tolist()
    return InvertedIndex(*sorted_seeds, topic_boundaries), np.argsort(order)


def _iter_shards(
    batches: Batches,
    row_filter: Callable[[pa.RecordBatch], np.ndarray],
    shard_bytes: int,
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        rows = np.flatnonzero(row_filter(batch))
        sizes = arrays.column_to_numpy(batch, "size")
        # Long documents tend to score high, so processing them first reduces top-k evictions.
        rows = rows[np.argsort(-sizes[rows], kind="stable")]
        for shard_slice in arrays.portions(sizes[rows] + _DOCUMENT_BYTES, shard_bytes):
            yield batch.take(rows[shard_slice])


def _encode_hits(scores: np.ndarray, doc_indices: np.ndarray) -> np.ndarray:
    """Pack score and document index into a uint64; non-negative float bits preserve sort order."""
    hits = scores.astype(np.float32).view(np.uint32).astype(np.uint64)
    hits <<= 32
    hits |= ~doc_indices.astype(np.uint32)
    return hits


def _decode_scores(hits: np.ndarray) -> np.ndarray:
    return (hits >> 32).astype(np.uint32).view(np.float32)


def _merge_top_k(
    top_k_by_block: dict[int, np.ndarray], block: int, hits: np.ndarray, depth: int
) -> None:
    combined = np.hstack([top_k_by_block.get(block, hits[:, :0]), hits])
    if combined.shape[1] > depth:
        combined.partition(-depth)
    top_k_by_block[block] = combined[:, -depth:].copy()


def _hits_to_batches(
    blocks: Iterable[tuple[int, np.ndarray]],
) -> Iterator[pa.RecordBatch]:
    for block, hits in blocks:
        yield pa.record_batch({"block": [block], "hits": [hits.tobytes()]})
