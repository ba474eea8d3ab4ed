"""SimHash near-duplicate detection using an inverted index keyed by byte position and value."""

import math
from collections.abc import Iterator
from functools import partial
from itertools import combinations, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flowgauge.llm.common import arrays
from flowgauge.llm.common.arrays import Batches, column_to_numpy
from flowgauge.llm.common.components import (
    EDGE_SCHEMA,
    Pairs,
    build_clusters,
    build_spanning_edges,
)
from flowgauge.llm.common.documents import DOC_TYPE, select_keyed_text
from flowgauge.llm.common.tiles import assign_tiles, map_tiles, should_compare_in_tile
from flowgauge.llm.common.words import WHITESPACE, Words, split_words
from flowgauge.scale.joins import join_lookup
from flowgauge.sources.files import ScratchTables, materialize

_BYTES = 8
_SEED = 42
_BLOCK_FINGERPRINTS = 2048
_TALLIES_AT_ONCE = 2**20
_SHINGLES_AT_ONCE = 2**17
_BITS_OF_BYTE = np.unpackbits(np.arange(256, dtype=np.uint8)[:, None], axis=1).astype(
    np.float64
)


def near_duplicates(
    docs: DataFrame, *, shingle_words: int = 3, max_distance: int = 3
) -> DataFrame:
    """Transitively cluster documents whose fingerprints are within Hamming distance `max_distance`.

    Returns `doc_id, fingerprint, component_id, component_size, kept, doc` for every row.
    `component_id` is the smallest id in the cluster and `kept` flags that document, including any
    duplicate rows of it. Texts without words have a zero fingerprint and are clustered as usual.
    """
    doc_fingerprints = materialize(fingerprints(docs, shingle_words), "fingerprints")
    doc_fingerprints = doc_fingerprints.withColumnRenamed("fingerprint", "member")
    with ScratchTables() as scratch:
        aggregates = F.min("doc").alias("first"), F.count("*").alias("copies")
        distinct_fingerprints = scratch.table(
            doc_fingerprints.groupBy("member").agg(*aggregates), "distinct-fingerprints"
        )
        clusters = build_clusters(
            distinct_fingerprints,
            find_hamming_edges(distinct_fingerprints, max_distance, scratch),
        )
    canonical_doc = F.coalesce("keeper", "doc")
    return join_lookup(doc_fingerprints, clusters, "member", "left").select(
        "doc.doc_id",
        F.lpad(F.lower(F.hex("member")), 2 * _BYTES, "0").alias("fingerprint"),
        canonical_doc["doc_id"].alias("component_id"),
        F.coalesce("size", F.lit(1)).alias("component_size"),
        (canonical_doc == F.col("doc")).alias("kept"),
        "doc",
    )


def fingerprints(docs: DataFrame, shingle_words: int = 3) -> DataFrame:
    """Return `doc, fingerprint`, the strict bitwise majority of each text's XXH64 shingle hashes.

    Words are split on ASCII whitespace. A text shorter than a shingle counts as one shingle.
    """

    def fingerprint_batches(batches: Batches) -> Iterator[pa.RecordBatch]:
        for batch in arrays.split_text_batches(batches):
            hashes = _compute_shingle_hashes(
                split_words(batch["text"], WHITESPACE), shingle_words
            )
            yield pa.record_batch(
                {"doc": batch["doc"], "fingerprint": _compute_majority_bits(*hashes)}
            )

    return select_keyed_text(docs).mapInArrow(
        fingerprint_batches, f"doc {DOC_TYPE}, fingerprint long"
    )


def find_hamming_edges(
    distinct_fingerprints: DataFrame, max_distance: int, scratch: ScratchTables
) -> DataFrame:
    """Return spanning edges that connect exactly the `member` values within `max_distance` bits.

    Such values match in at least 8 - `max_distance` byte positions, at least half of which fall in
    one half of the fingerprint. The index is sharded by each such byte combination (an anchor) to
    keep posting lists short: at distance 3, a fingerprint is indexed under 8 anchors of 3 bytes.
    Within a shard, postings for the other positions are used to count each pair's matching bytes.
    """
    if not 0 <= max_distance < _BYTES - 1:
        raise ValueError("the distance must lie between 0 and 6 bits")
    num_anchor_bytes = math.ceil((_BYTES - max_distance) / 2)
    halves = range(_BYTES // 2), range(_BYTES // 2, _BYTES)
    masks = [
        int.from_bytes(
            [255 * (pos in anchor) for pos in range(_BYTES)], "little", signed=True
        )
        for half in halves
        for anchor in combinations(half, num_anchor_bytes)
    ]
    shards = distinct_fingerprints.select(
        "member", F.explode(F.lit(masks)).alias("anchor")
    ).withColumn(
        "shard", F.xxhash64("anchor", F.col("member").bitwiseAND(F.col("anchor")))
    )
    tiled = assign_tiles(shards, "shard", scratch, _BLOCK_FINGERPRINTS, weigh_one_in=32)
    return map_tiles(
        tiled,
        partial(_find_tile_edges, anchored=num_anchor_bytes, distance=max_distance),
        EDGE_SCHEMA,
    )


def _compute_shingle_hashes(words: Words, width: int) -> tuple[np.ndarray, np.ndarray]:
    lowercased = np.frombuffer(words.folded, np.uint8)
    keep_mask = lowercased != ord(" ")
    keep_mask[words.ends] = True
    normalized = lowercased[keep_mask].tobytes()
    word_offsets = arrays.lengths_to_offsets(words.ends - words.starts + 1)

    word_counts = np.diff(words.bounds)
    shingle_counts = np.maximum(word_counts - width + 1, np.minimum(word_counts, 1))
    first_words = arrays.concat_ranges(words.bounds[:-1], shingle_counts)
    starts = word_offsets[first_words]
    ends = (
        word_offsets[
            first_words + np.repeat(np.minimum(word_counts, width), shingle_counts)
        ]
        - 1
    )
    hashes = np.empty(len(first_words), np.uint64)
    for batch_start in range(0, len(first_words), _SHINGLES_AT_ONCE):
        batch_slice = slice(batch_start, batch_start + _SHINGLES_AT_ONCE)
        spans = zip(starts[batch_slice].tolist(), ends[batch_slice].tolist())
        shingles = [normalized[start:end] for start, end in spans]
        hashes[batch_slice] = np.fromiter(
            map(xxhash.xxh64_intdigest, shingles, repeat(_SEED)), np.uint64
        )
    return hashes, shingle_counts


def _compute_majority_bits(hashes: np.ndarray, counts: np.ndarray) -> np.ndarray:
    bin_offsets = np.repeat(np.arange(len(counts)) * 256, counts)
    majority = np.empty((len(counts), _BYTES), np.uint8)
    for position, values in enumerate(_to_byte_matrix(hashes).T):
        histogram = np.bincount(
            bin_offsets + values, minlength=256 * len(counts)
        ).reshape(-1, 256)
        majority[:, position] = np.packbits(
            2 * (histogram @ _BITS_OF_BYTE) > counts[:, None]
        )
    return majority.view(np.int64).ravel()


def _find_tile_edges(
    tiles: pa.RecordBatch, anchored: int, distance: int
) -> pa.RecordBatch:
    simhashes = column_to_numpy(tiles, "member")

    def filter_by_distance(pairs: Pairs) -> Pairs:
        left, right = pairs
        is_near = (
            np.bitwise_count((simhashes[left] ^ simhashes[right]).view(np.uint64))
            <= distance
        )
        return left[is_near], right[is_near]

    candidates = _find_pairs_sharing_bytes(tiles, at_least=_BYTES - distance - anchored)
    return build_spanning_edges(simhashes, map(filter_by_distance, candidates))


def _find_pairs_sharing_bytes(tiles: pa.RecordBatch, at_least: int) -> Iterator[Pairs]:
    """Yield row pairs that match in `at_least` or more byte positions outside their anchor."""
    num_rows = len(tiles)
    sides = column_to_numpy(tiles, "side")
    tile_ids = arrays.offsets_to_segment_ids(
        arrays.find_run_offsets(column_to_numpy(tiles, "tile"))
    )
    terms = (tile_ids[:, None] * _BYTES + np.arange(_BYTES)) * 256 + _to_byte_matrix(
        column_to_numpy(tiles, "member")
    )
    terms = terms[_to_byte_matrix(column_to_numpy(tiles, "anchor")) == 0].reshape(
        num_rows, -1
    )

    postings = terms * num_rows + np.arange(num_rows)[:, None]
    index = np.sort(postings, axis=None)
    match_starts = np.searchsorted(index, postings, "right")
    match_counts = np.searchsorted(index, (terms + 1) * num_rows) - match_starts
    posting_rows = index % num_rows
    matches_per_row = match_counts.sum(axis=1)
    for rows in arrays.portions(matches_per_row, _TALLIES_AT_ONCE):
        left = np.repeat(np.arange(rows.start, rows.stop), matches_per_row[rows])
        right = posting_rows[
            arrays.concat_ranges(match_starts[rows].ravel(), match_counts[rows].ravel())
        ]
        pairs, shared_bytes = arrays.count_unique(
            (left * num_rows + right)[should_compare_in_tile(sides[left], sides[right])]
        )
        yield np.divmod(pairs[shared_bytes >= at_least], num_rows)


def _to_byte_matrix(values: np.ndarray) -> np.ndarray:
    return values.view(np.uint8).reshape(-1, _BYTES)
