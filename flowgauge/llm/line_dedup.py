"""Remove near-duplicate lines using an exact set-similarity join.

Applies the prefix, length and positional filters from PPJoin (Xiao et al., 2008), followed by the
bitmap filter from Sandes et al. (2017). Each prunes only pairs that cannot reach the threshold.
"""

from collections.abc import Iterator
from fractions import Fraction
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from flowgauge.functions.settings import query_setting
from flowgauge.llm.common import arrays
from flowgauge.llm.common.arrays import Batches, column_to_numpy
from flowgauge.llm.common.components import (
    EDGE_SCHEMA,
    Pairs,
    connected_components,
    label_row_components,
    build_spanning_edges,
)
from flowgauge.llm.common.counters import Increments, count_into_slots, hash_to_slot
from flowgauge.llm.common.documents import DOC_TYPE, select_keyed_text
from flowgauge.llm.common.jaccard import (
    exact_threshold,
    meets_threshold,
    assign_sets_to_tiles,
    find_similar_pairs,
)
from flowgauge.llm.common.spans import build_shingle_sets, remove_spans
from flowgauge.llm.common.tiles import assign_tiles, map_tiles, should_compare_in_tile
from flowgauge.llm.common.words import split_words
from flowgauge.scale.joins import join_lookup, bloom_prefilter
from flowgauge.sources.files import ScratchTables, materialize

_LINES = (
    f"doc {DOC_TYPE}, line_no int, start int, end int, member long, checksum int, size int,"
    " prefix binary, bitmap binary"
)
_CLASS = ["member", "checksum"]
_BLOCK_POSTINGS = 2048
_MANY_PARTNERS, _TRIES = 64, 8
_LARGE_FAMILY = 2048
_BATCH_BYTES = "spark.sql.execution.arrow.maxBytesPerBatch"
# Widths are powers of two (in 64-bit words), so a wide bitmap can be XOR-folded to a narrower one.
_BITMAP_WIDTHS = 2 ** np.arange(7)
_TOKENS_PER_BITMAP_WORD = 72


def deduplicate_lines(
    docs: DataFrame,
    *,
    threshold: float = 0.8,
    min_words: int = 1,
    rarity_bits: int = 22,
) -> DataFrame:
    """Remove every line whose word set has a Jaccard similarity of at least `threshold` with that
    of an earlier line, either in the same document or in one with a smaller ID.

    Lines with identical word sets form an equivalence class and enter the join once. Candidate
    pairs of classes are grouped into connected components, and each component is verified exactly,
    in tiles, without materialising its pairs. Word frequencies are counted over the whole corpus
    in 2 ** `rarity_bits` hash slots; more slots speed up the join for a large vocabulary and never
    change the result. Words are compared by 64-bit hash.

    Returns `doc_id, text, removed_lines, n_links, matches, doc` for every row, with deduplicated
    text. `matches` lists the lines that have a duplicate or near duplicate: `line_no`, the first
    line of their class (`class_doc_id` and `class_line_no`), the number of similar classes
    (`links`), and `removed`. Lines with fewer than `min_words` distinct words, including blank
    lines, are always kept. Identical input rows get the same result and are not deduplicated
    against each other. Null text becomes an empty string.
    """
    min_similarity = exact_threshold(threshold)
    corpus = select_keyed_text(docs)
    with ScratchTables() as scratch:
        lines = scratch.table(
            _extract_lines(corpus, min_similarity, max(min_words, 1), 2**rarity_bits),
            "lines",
        )
        classes = scratch.table(
            lines.groupBy(_CLASS).agg(
                F.min(F.struct("doc", "line_no", "start", "end")).alias("first"),
                F.count("*").alias("copies"),
                *(F.first(name).alias(name) for name in ("size", "prefix", "bitmap")),
            ),
            "line-classes",
        )
        components = connected_components(
            _find_candidate_edges(classes, min_similarity, scratch), scratch
        )
        candidates = bloom_prefilter(
            classes.select(*_CLASS, "first", "prefix"), components, "member"
        )
        candidates = scratch.table(
            candidates.join(components, "member"), "related-classes"
        )
        duplicate_classes = classes.where(F.col("copies") > 1).select(
            *_CLASS, "first", F.lit(0), "first"
        )
        matched_classes = scratch.table(
            _verify_candidates(corpus, candidates, min_similarity, scratch)
            .union(duplicate_classes)
            .groupBy(_CLASS)
            .agg(F.first("first"), F.sum("links"), F.min("earliest"))
            .toDF(*_CLASS, "first", "links", "earliest"),
            "matched-classes",
        )
        line_matches = materialize(
            _collect_matched_lines(lines, matched_classes), "line-matches"
        )

    matches = F.coalesce("matches", F.array())
    removed = F.filter(matches, lambda line: line["removed"])
    return corpus.join(line_matches, "doc", "left").select(
        "doc.doc_id",
        remove_spans(F.col("text"), removed).alias("text"),
        F.size(removed).alias("removed_lines"),
        F.aggregate(
            matches["links"], F.lit(0).cast("long"), lambda acc, x: acc + x
        ).alias("n_links"),
        F.transform(matches, lambda line: line.dropFields("start", "end")).alias(
            "matches"
        ),
        "doc",
    )


def _extract_lines(
    corpus: DataFrame, threshold: Fraction, min_words: int, slots: int
) -> DataFrame:
    """Return one row per line with its prefix of rarest tokens. Similar sets share at least one."""

    def emit_word_counts(batch: pa.RecordBatch) -> Iterator[Increments]:
        yield hash_to_slot(split_words(batch["text"]).hashes(), slots), 1

    counts = count_into_slots(corpus.select("text"), slots, emit_word_counts)
    freq_levels = corpus.sparkSession.sparkContext.broadcast(
        (4 * np.log2(counts + 1)).astype(np.uint8)
    )

    def compute_signatures(batches: Batches) -> Iterator[pa.RecordBatch]:
        for batch in arrays.split_text_batches(batches):
            lines = _compute_line_signatures(batch, freq_levels.value, threshold)
            yield lines.filter(column_to_numpy(lines, "size") >= min_words)

    return corpus.mapInArrow(compute_signatures, _LINES)


def _compute_line_signatures(
    batch: pa.RecordBatch, freq_levels: np.ndarray, threshold: Fraction
) -> pa.RecordBatch:
    words = split_words(batch["text"])
    hashes = words.hashes()
    line_offsets = words.line_bounds()
    # Pack each word's frequency level above its hash so that rare words sort first.
    tokens = (
        freq_levels[hash_to_slot(hashes, len(freq_levels))].astype(np.uint64) << 56
        | hashes >> 8
    )
    tokens, _, token_offsets = arrays.count_unique_per_segment(
        tokens, words.before(line_offsets)
    )
    sizes = np.diff(token_offsets)
    prefix_lengths = np.minimum(
        sizes - _min_candidate_size(sizes, threshold) + 1, sizes
    )
    prefix_tokens = tokens[
        arrays.concat_ranges(token_offsets[:-1], prefix_lengths)
    ].astype(np.int32)
    doc_idx = words.text_at(line_offsets[:-1])
    columns = {
        "doc": batch["doc"].take(doc_idx),
        "line_no": (np.arange(len(doc_idx)) - np.searchsorted(doc_idx, doc_idx)).astype(
            np.int32
        ),
        "start": (line_offsets[:-1] - words.text_bounds[doc_idx]).astype(np.int32),
        "end": (line_offsets[1:] - words.text_bounds[doc_idx]).astype(np.int32),
        "member": arrays.reduce_segments(
            np.add, arrays.mix64(tokens), token_offsets
        ).view(np.int64),
        "checksum": arrays.reduce_segments(
            np.bitwise_xor, tokens, token_offsets
        ).astype(np.int32),
        "size": sizes.astype(np.int32),
        "prefix": arrays.pack_binary_column(
            prefix_tokens, arrays.lengths_to_offsets(prefix_lengths)
        ),
        "bitmap": _build_bitmaps(tokens, sizes),
    }
    return pa.record_batch(columns)


def _min_candidate_size(sizes: np.ndarray, threshold: Fraction) -> np.ndarray:
    """Return the minimum size a candidate needs to reach `threshold` with each set."""
    return -(-sizes * threshold.numerator // threshold.denominator)


def _build_bitmaps(tokens: np.ndarray, sizes: np.ndarray) -> pa.BinaryArray:
    """Build XOR bitmaps whose Hamming distance is at most the sets' symmetric difference size."""
    widths = _BITMAP_WIDTHS[
        np.searchsorted(_BITMAP_WIDTHS[:-1] * _TOKENS_PER_BITMAP_WORD, sizes)
    ]
    offsets = arrays.lengths_to_offsets(widths)
    word_idx = (tokens >> 6).view(np.int64) & np.repeat(widths - 1, sizes)
    bitmaps = np.zeros(offsets[-1], np.uint64)
    np.bitwise_xor.at(
        bitmaps, np.repeat(offsets[:-1], sizes) + word_idx, 1 << (tokens & 63)
    )
    return arrays.pack_binary_column(bitmaps, offsets)


def _prefix_positions() -> Column:
    return F.sequence(F.lit(0), (F.length("prefix") / 4 - 1).cast("int"))


def _prefix_token_at(position: Column) -> Column:
    return F.hash(F.substring("prefix", 4 * position + 1, 4))


def _find_candidate_edges(
    classes: DataFrame, threshold: Fraction, scratch: ScratchTables
) -> DataFrame:
    postings = classes.withColumn("position", F.explode(_prefix_positions())).select(
        "member",
        "size",
        "bitmap",
        "position",
        _prefix_token_at(F.col("position")).alias("token"),
    )

    def build_edges(tiles: pa.RecordBatch) -> pa.RecordBatch:
        return build_spanning_edges(
            column_to_numpy(tiles, "member"), _filter_candidate_pairs(tiles, threshold)
        )

    tiled = assign_tiles(postings, "token", scratch, _BLOCK_POSTINGS, weigh_one_in=64)
    # Postings are small, so checking the Arrow batch size after each would double the transfer cost.
    with query_setting(classes.sparkSession, _BATCH_BYTES, str(2**31 - 1)):
        return scratch.table(
            map_tiles(tiled, build_edges, EDGE_SCHEMA).distinct(), "candidate-links"
        )


def _filter_candidate_pairs(
    tiles: pa.RecordBatch, threshold: Fraction
) -> Iterator[Pairs]:
    """Yield enough pairs to connect all postings that may be similar.

    The filters assume that the postings' token is the first one their sets share. Postings with
    many candidates are first compared with a small random sample. This connects large clusters of
    near duplicates early, so pairs within a tile's majority component can be skipped.
    """
    sides = column_to_numpy(tiles, "side")
    sizes = column_to_numpy(tiles, "size").astype(np.int64)
    remaining = sizes - column_to_numpy(tiles, "position")
    tile_keys = (
        arrays.offsets_to_segment_ids(
            arrays.find_run_offsets(column_to_numpy(tiles, "tile"))
        )
        << 32
    )
    size_order = np.argsort(tile_keys + sizes)
    ranks = np.empty_like(size_order)
    ranks[size_order] = np.arange(len(tiles))

    max_sizes = (
        remaining * threshold.denominator // threshold.numerator + remaining - sizes
    )
    sorted_keys = (tile_keys + sizes)[size_order]
    starts = np.searchsorted(
        sorted_keys, tile_keys + _min_candidate_size(sizes, threshold)
    )
    ends = np.minimum(
        np.searchsorted(sorted_keys, tile_keys + max_sizes, "right"), ranks
    )
    bitmaps = _FoldedBitmaps(tiles["bitmap"])

    def apply_filters(left: np.ndarray, right: np.ndarray) -> Pairs:
        mask = meets_threshold(threshold, remaining[right], sizes[left] + sizes[right])
        mask &= should_compare_in_tile(sides[left], sides[right])
        left, right = left[mask], right[mask]
        total_sizes = sizes[left] + sizes[right]
        mask = meets_threshold(
            threshold, (total_sizes - bitmaps.distances(left, right)) // 2, total_sizes
        )
        return left[mask], right[mask]

    probe_rows = np.repeat(np.flatnonzero(ends - starts > _MANY_PARTNERS), _TRIES)
    sampled_pairs = apply_filters(
        probe_rows,
        size_order[
            np.random.default_rng(0).integers(starts[probe_rows], ends[probe_rows])
        ],
    )
    yield sampled_pairs
    roots = label_row_components(len(tiles), [sampled_pairs])
    in_majority = (
        2 * np.bincount(roots)[roots] > np.bincount(tile_keys >> 32)[tile_keys >> 32]
    )
    for is_target, range_ends in (~in_majority, ends), (
        in_majority,
        np.where(in_majority, 0, ends),
    ):
        targets = size_order[is_target[size_order]]
        target_offsets = arrays.lengths_to_offsets(is_target[size_order])
        for left, target_idx in arrays.iter_range_pairs(
            target_offsets[starts], target_offsets[range_ends]
        ):
            yield apply_filters(left, targets[target_idx])


class _FoldedBitmaps:
    """A batch of bitmaps, XOR-folded to every narrower width so that any two can be compared."""

    def __init__(self, column: pa.BinaryArray) -> None:
        words, offsets = arrays.unpack_binary_column(column, np.uint64)
        self.widths = np.diff(offsets)
        self.places = np.empty(len(column), np.int64)
        self.folded: dict[int, np.ndarray] = {}
        wider = np.empty((0, 2 * _BITMAP_WIDTHS[-1]), np.uint64)
        for width in reversed(_BITMAP_WIDTHS.tolist()):
            rows = np.flatnonzero(self.widths == width)
            self.places[rows] = len(wider) + np.arange(len(rows))
            unfolded = words[offsets[rows, None] + np.arange(width)]
            wider = self.folded[width] = np.vstack(
                [wider[:, :width] ^ wider[:, width:], unfolded]
            )

    def distances(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return each pair's Hamming distance, a lower bound on its symmetric difference size."""
        distances = np.empty(len(left), np.int64)
        common_widths = np.minimum(self.widths[left], self.widths[right])
        for width, bitmaps in self.folded.items():
            pairs = np.flatnonzero(common_widths == width)
            diff_bits = (
                bitmaps[self.places[left[pairs]]] ^ bitmaps[self.places[right[pairs]]]
            )
            distances[pairs] = np.bitwise_count(diff_bits).sum(axis=1)
        return distances


def _verify_candidates(
    corpus: DataFrame,
    candidates: DataFrame,
    threshold: Fraction,
    scratch: ScratchTables,
) -> DataFrame:
    """Count similar classes (`links`) and find the `earliest` matching line per class and tile."""
    tokens = build_shingle_sets(corpus, candidates.select("member", "first.*"), width=1)
    word_sets = scratch.table(candidates.join(tokens, "member"), "word-sets")
    line_type = word_sets.schema["first"].dataType.simpleString()
    schema = f"member long, checksum int, first {line_type}, links long, earliest {line_type}"
    tiled = assign_sets_to_tiles(
        _build_comparison_groups(word_sets, scratch), "meeting", scratch
    )
    return map_tiles(tiled, partial(_count_edges, threshold=threshold), schema)


def _build_comparison_groups(word_sets: DataFrame, scratch: ScratchTables) -> DataFrame:
    """Assign one blocking key per component, or one per prefix token for large, sparse components.

    When blocking by token, a pair of classes is counted only under its smallest shared prefix
    token. That is the only group in which the two have no `earlier` token in common.
    """
    component_size = F.sum("members").cast("double")
    sparse_components = (
        word_sets.withColumn("position", F.explode(_prefix_positions()))
        .groupBy("component", _prefix_token_at(F.col("position")))
        .agg(
            F.count("*").alias("holders"),
            F.count_if(F.col("position") == 0).alias("members"),
        )
        .groupBy("component")
        .agg(
            component_size.alias("members"),
            F.sum(F.pow("holders", 2)).alias("pairs_by_token"),
        )
        .where(
            F.col("members")
            > F.greatest(F.sqrt("pairs_by_token"), F.lit(_LARGE_FAMILY))
        )
    )
    tokens = F.sort_array(
        F.array_distinct(F.transform(_prefix_positions(), _prefix_token_at))
    )
    return (
        join_lookup(
            word_sets, scratch.table(sparse_components, "chains"), "component", "left"
        )
        .withColumn(
            "places", F.when(F.col("members").isNotNull(), tokens).otherwise(F.lit([0]))
        )
        .select("*", F.posexplode("places").alias("number", "place"))
        .withColumn("meeting", F.xxhash64("component", "place"))
        .withColumn("earlier", F.slice("places", 1, F.col("number")))
        .select("meeting", *_CLASS, "first", "tokens", "earlier")
    )


def _count_edges(tiles: pa.RecordBatch, threshold: Fraction) -> pa.RecordBatch:
    first_lines = tiles["first"]
    is_null_id, doc_id, text_hash = first_lines.field("doc").flatten()
    sort_keys = first_lines.field("line_no"), text_hash, doc_id.fill_null(0), is_null_id
    order = np.lexsort([key.to_numpy(zero_copy_only=False) for key in sort_keys])
    ranks = np.argsort(order)
    degrees = np.zeros(len(tiles), np.int64)
    min_ranks = ranks.copy()
    for left, right in find_similar_pairs(tiles, threshold, unless_sharing="earlier"):
        for src, dst in (left, right), (right, left):
            np.add.at(degrees, src, 1)
            np.minimum.at(min_ranks, src, ranks[dst])
    edge_counts = tiles.select([*_CLASS, "first"]).append_column("links", degrees)
    return edge_counts.append_column(
        "earliest", first_lines.take(order[min_ranks])
    ).filter(degrees > 0)


def _collect_matched_lines(lines: DataFrame, matched_classes: DataFrame) -> DataFrame:
    """Group matched lines by document, omitting documents with no matches."""
    location_cols = "doc", "line_no", "start", "end"
    match = F.struct(
        "line_no",
        F.col("first.doc.doc_id").alias("class_doc_id"),
        F.col("first.line_no").alias("class_line_no"),
        "links",
        (F.col("earliest") < F.struct(*location_cols)).alias("removed"),
        "start",
        "end",
    )
    candidates = bloom_prefilter(
        lines.select(*_CLASS, *location_cols), matched_classes, "member"
    )
    return (
        join_lookup(candidates, matched_classes, _CLASS)
        .groupBy("doc")
        .agg(F.sort_array(F.collect_set(match)).alias("matches"))
    )
