"""Deduplicate passages in documents using MinHash LSH over their paragraphs."""

import math
from collections.abc import Iterator
from fractions import Fraction
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from flowgauge.llm.common import arrays
from flowgauge.llm.common.arrays import GOLDEN, Batches
from flowgauge.llm.common.components import (
    EDGE_SCHEMA,
    build_clusters,
    connected_components,
    build_spanning_edges,
)
from flowgauge.llm.common.documents import DOC_TYPE, select_keyed_text
from flowgauge.llm.common.jaccard import (
    exact_threshold,
    meets_threshold,
    assign_sets_to_tiles,
    find_similar_pairs,
)
from flowgauge.llm.common.spans import build_shingle_sets, remove_spans
from flowgauge.llm.common.tiles import map_tiles
from flowgauge.llm.common.words import Words, hash_shingles, split_words, hash_windows
from flowgauge.scale.joins import join_lookup, bloom_prefilter
from flowgauge.sources.files import ScratchTables, materialize

_PASSAGES = f"doc {DOC_TYPE}, start int, end int, member long, bands array<long>, position int, words int"
_SIDES = f"doc {DOC_TYPE}, position int, removed boolean, leftwards boolean, lane long"
_CONTINUATIONS = f"{_SIDES}, lanes long, starts binary, ends binary, members binary"
_EXTENSIONS = f"{_SIDES}, start int, end int, member long, is_reached boolean"
_SIDES_PER_LANE = 2**14


class Banding(NamedTuple):
    """LSH parameters: two sets collide if all `rows` MinHashes match in any of `bands` bands."""

    bands: int
    rows: int

    def recall(self, similarity: float) -> float:
        """Return the collision probability for two sets with this Jaccard similarity."""
        return 1 - (1 - similarity**self.rows) ** self.bands


def tune_bands(threshold: float, recall: float, max_hashes: int) -> Banding:
    """Return the most selective banding within `max_hashes` that meets `recall` at `threshold`."""
    for rows in range(max_hashes, 0, -1):
        for bands in range(1, max_hashes // rows + 1):
            if Banding(bands, rows).recall(threshold) >= recall:
                return Banding(bands, rows)
    raise ValueError(
        f"{max_hashes} hashes cannot reach a recall of {recall} at {threshold}"
    )


def deduplicate_passages(
    docs: DataFrame,
    *,
    threshold: float = 0.8,
    shingle_words: int = 5,
    min_words: int = 50,
    recall: float = 0.999,
    max_hashes: int = 64,
) -> DataFrame:
    """Cluster duplicate passages, keep the first of each cluster and remove the others.

    A paragraph is a line with at least one shingle. Identical paragraphs are grouped, groups that
    collide in an LSH band are verified by the exact Jaccard similarity of their shingles, and
    verified pairs are merged into connected components. Bands are tuned to achieve `recall` for
    pairs exactly at the threshold, and higher recall above it. Consecutive paragraphs that each
    duplicate an earlier one are removed if they total at least `min_words` words. Lines without a
    shingle do not break such a run.

    Paragraph matching misses passages that are embedded in a line or wrapped differently. To catch
    these, each window of `min_words` words is fingerprinted by its minimum-hash excerpt of two
    thirds that length (winnowing), and identical excerpts are clustered too. Matches are extended
    in both directions while they agree with an earlier occurrence, so every exact duplicate of at
    least `min_words` words is removed in full.

    Returns `doc_id, text, removed_bytes, n_repeats, repeats, doc` for every row, with the
    deduplicated text. `repeats` lists the document's clustered passages as `start, end, cluster_id,
    keep_id, removed`. Duplicate input rows get the same result and are not deduplicated against
    each other. A null text becomes an empty string.
    """
    if not 0 < shingle_words <= min_words:
        raise ValueError("a paragraph must be at least one shingle long")
    min_similarity = exact_threshold(threshold)
    corpus = select_keyed_text(docs)
    banding = tune_bands(threshold, recall, max_hashes)

    def extract_passages(batches: Batches) -> Iterator[pa.RecordBatch]:
        for batch in arrays.split_text_batches(batches):
            words = split_words(batch["text"])
            hashes = words.hashes()
            yield _extract_paragraphs(
                batch["doc"], words, hashes, shingle_words, banding
            )
            yield _extract_excerpts(batch["doc"], words, hashes, min_words)

    location = F.struct("doc", "start", "end")
    is_paragraph = F.col("words").isNotNull()
    with ScratchTables() as extension_scratch, ScratchTables() as scratch:
        passages = scratch.table(
            corpus.mapInArrow(extract_passages, _PASSAGES), "passages"
        )
        duplicate_excerpts = scratch.table(
            passages.where(~is_paragraph)
            .groupBy("member")
            .agg(F.min(location).alias("keeper"), F.count("*").alias("size"))
            .where(F.col("size") > 1),
            "excerpt-clusters",
        )
        paragraph_groups = scratch.table(
            passages.where(is_paragraph)
            .groupBy("member")
            .agg(F.min(location), F.count("*"), F.first("bands"))
            .toDF("member", "first", "copies", "bands"),
            "paragraph-classes",
        )
        buckets = _find_band_collisions(paragraph_groups, scratch)
        colliding = paragraph_groups.join(buckets.select("member").distinct(), "member")
        colliding = scratch.table(
            colliding.select("member", "first.*"), "colliding-paragraphs"
        )
        shingle_sets = build_shingle_sets(corpus, colliding, shingle_words)
        edges = _find_verified_edges(
            buckets,
            scratch.table(shingle_sets, "shingle-sets"),
            min_similarity,
            scratch,
        )
        excerpt_clusters = duplicate_excerpts.withColumn("component", F.col("member"))
        clusters = build_clusters(paragraph_groups, edges).unionByName(excerpt_clusters)
        candidates = bloom_prefilter(passages.drop("bands"), clusters, "member")
        matches = extension_scratch.table(
            join_lookup(candidates, clusters, "member").select(
                *candidates.columns,
                F.col("component").alias("cluster_id"),
                F.col("keeper.doc.doc_id").alias("keep_id"),
                (F.col("keeper") != location).alias("removed"),
            ),
            "matched-passages",
        )
        scratch.close()
        paragraphs = _filter_long_runs(matches.where(is_paragraph), min_words)
        excerpts = _extend_matches(
            matches.where(~is_paragraph), corpus, min_words, extension_scratch
        )
        repeat = F.struct("start", "end", "cluster_id", "keep_id", "removed")
        repeats_by_doc = materialize(
            paragraphs.unionByName(excerpts)
            .groupBy("doc")
            .agg(F.sort_array(F.collect_set(repeat)).alias("repeats")),
            "passage-repeats",
        )

    repeats = F.coalesce("repeats", F.array())
    deduplicated_text = remove_spans(
        F.col("text"), F.filter(repeats, lambda passage: passage["removed"])
    )
    return (
        corpus.join(repeats_by_doc, "doc", "left")
        .withColumn("rest", deduplicated_text)
        .select(
            "doc.doc_id",
            F.col("rest").alias("text"),
            (F.octet_length("text") - F.octet_length("rest")).alias("removed_bytes"),
            F.size(repeats).alias("n_repeats"),
            repeats.alias("repeats"),
            "doc",
        )
    )


def _extract_paragraphs(
    docs: pa.Array, words: Words, hashes: np.ndarray, width: int, banding: Banding
) -> pa.RecordBatch:
    """Extract and hash paragraphs. `position` counts the words in the text's earlier paragraphs."""
    line_bounds = words.line_bounds()
    first_words = words.before(line_bounds)
    lines = np.flatnonzero(np.diff(first_words) >= width)
    shingles, bounds = hash_shingles(
        hashes, first_words[lines], first_words[lines + 1], width
    )

    # An odd multiplier permutes the 64-bit shingle hashes, which are already random.
    multipliers = (
        arrays.mix64(np.arange(1, math.prod(banding) + 1, dtype=np.uint64) * GOLDEN) | 1
    )
    band_keys = np.zeros((banding.bands, len(lines)), np.uint64)
    for hash_idx, multiplier in enumerate(multipliers):
        band = hash_idx // banding.rows
        band_keys[band] = arrays.mix64(
            band_keys[band] + np.minimum.reduceat(shingles * multiplier, bounds[:-1])
        )
    band_bounds = np.arange(len(lines) + 1) * banding.bands
    bands = arrays.to_list_column(band_keys.T.ravel().view(np.int64), band_bounds)
    digests = np.add.reduceat(shingles, bounds[:-1])
    starts = line_bounds[lines]
    ends = line_bounds[lines + 1]
    word_counts = np.diff(first_words)[lines]
    text_idx = words.text_at(starts)
    word_offsets = arrays.lengths_to_offsets(word_counts)
    positions = word_offsets[:-1] - word_offsets[np.searchsorted(text_idx, text_idx)]
    return (
        _build_passage_batch(docs, words, starts, ends, arrays.mix64(digests), bands)
        .append_column("position", pa.array(positions, pa.int32()))
        .append_column("words", pa.array(word_counts, pa.int32()))
    )


def _get_excerpt_width(min_words: int) -> int:
    return math.ceil(2 * min_words / 3)


def _extract_excerpts(
    docs: pa.Array, words: Words, hashes: np.ndarray, min_words: int
) -> pa.RecordBatch:
    """Winnow excerpts. `position` is the first word's index; `bands` and `words` are null."""
    width = _get_excerpt_width(min_words)
    digests = hash_windows(hashes, width)
    num_windows = max(len(hashes) - min_words + 1, 0)
    shifts = [
        slice(shift, shift + num_windows) for shift in range(min_words - width + 1)
    ]
    min_digests = digests[shifts[0]].copy()
    for shift in shifts:
        np.minimum(min_digests, digests[shift], out=min_digests)
    text_ends = np.repeat(words.bounds[1:], np.diff(words.bounds))[:num_windows]
    in_one_text = np.arange(num_windows) + min_words <= text_ends
    is_selected = np.zeros(len(digests), bool)
    for shift in shifts:
        is_selected[shift] |= in_one_text & (digests[shift] == min_digests)
    selected = np.flatnonzero(is_selected)
    starts = words.starts[selected]
    ends = words.ends[selected + width - 1]
    null_bands = pa.nulls(len(selected), pa.list_(pa.int64()))
    positions = selected - words.bounds[words.text_at(starts)]
    return (
        _build_passage_batch(docs, words, starts, ends, digests[selected], null_bands)
        .append_column("position", pa.array(positions, pa.int32()))
        .append_column("words", pa.nulls(len(selected), pa.int32()))
    )


def _build_passage_batch(
    docs: pa.Array,
    words: Words,
    starts: np.ndarray,
    ends: np.ndarray,
    digests: np.ndarray,
    bands: pa.Array,
) -> pa.RecordBatch:
    text_idx = words.text_at(starts)
    columns = {
        "doc": docs.take(text_idx),
        "start": (starts - words.text_bounds[text_idx]).astype(np.int32),
        "end": (ends - words.text_bounds[text_idx]).astype(np.int32),
        "member": digests.view(np.int64),
        "bands": bands,
    }
    return pa.record_batch(columns)


def _filter_long_runs(paragraphs: DataFrame, min_words: int) -> DataFrame:
    """Return matched paragraphs in runs of at least `min_words` words with the same `removed`."""
    cumulative_words = F.sum("words").over(
        Window.partitionBy("doc", "removed").orderBy("position")
    )
    run_words = F.sum("words").over(Window.partitionBy("doc", "removed", "skipped"))
    return (
        paragraphs.repartition("doc")
        .distinct()
        .withColumn("skipped", F.col("position") + F.col("words") - cumulative_words)
        .withColumn("run_words", run_words)
        .where(F.col("run_words") >= min_words)
        .select(paragraphs.columns)
    )


def _extend_matches(
    excerpts: DataFrame, corpus: DataFrame, min_words: int, scratch: ScratchTables
) -> DataFrame:
    """Extend `start` and `end` of matched excerpts to cover the full duplicate span.

    A duplicate that continues for more than `max_extension` words contains another excerpt, so no
    excerpt needs extending further, and one with removed excerpts that far away on both sides needs
    no extension. Among excerpts that share all those words on one side, only the first is compared
    word by word, within a task, against the other continuations of the same excerpt. The partition
    key `lane` is salted for excerpts with very many continuations, and the first occurrences in
    each lane are then compared across lanes.
    """
    width = _get_excerpt_width(min_words)
    max_extension = min_words - width

    def load_continuations(sides: DataFrame, longest_only: bool) -> DataFrame:
        def extract_continuations(batches: Batches) -> Iterator[pa.RecordBatch]:
            for batch in arrays.split_text_batches(batches):
                continuations = _build_continuations(
                    batch, width, max_extension, longest_only
                )
                yield (
                    _select_extensions(continuations, slice(None), is_reached=False)
                    if longest_only
                    else continuations
                )

        sides_agg = F.collect_set(
            F.struct("position", "removed", "leftwards", "lanes")
        ).alias("sides")
        sides_by_doc = scratch.table(
            sides.groupBy("doc").agg(sides_agg), "sides-to-extend"
        )
        matched_docs = bloom_prefilter(corpus, sides_by_doc, "doc").join(
            sides_by_doc, "doc"
        )
        return matched_docs.mapInArrow(
            extract_continuations, _EXTENSIONS if longest_only else _CONTINUATIONS
        )

    def compare_within_lanes(batches: Batches) -> Iterator[pa.RecordBatch]:
        for batch in arrays.rebatch_by_key(batches, "lane"):
            yield from _compare_continuations(batch)

    def flag_shared_extensions(extensions: DataFrame) -> DataFrame:
        location = F.struct("doc", "position")
        occurrences = extensions.groupBy("member").agg(
            F.min(location).alias("first"), F.max(location).alias("last")
        )
        shared = scratch.table(
            occurrences.where("first != last").drop("last"), "shared-extensions"
        )
        is_first = F.nvl("first", location) == location
        is_reached = F.isnotnull("first") & ~(is_first & F.col("removed"))
        flags = {"is_first": is_first, "is_reached": is_reached}
        flagged = join_lookup(extensions, shared, "member", "left").withColumns(flags)
        return flagged.drop("member", "first")

    doc_window = Window.partitionBy("doc").orderBy("position")
    frames = doc_window.rangeBetween(-width, -max_extension), doc_window.rangeBetween(
        max_extension, width
    )
    is_outer = F.least(*(F.count("*").over(frame) for frame in frames)) == 0
    outer_excerpts = (
        excerpts.where("removed").withColumn("is_outer", is_outer).where("is_outer")
    )
    members = scratch.table(
        outer_excerpts.select("member").distinct(), "outer-excerpts"
    )
    candidates = join_lookup(excerpts, members, "member", "left_semi").repartition(
        "doc"
    )
    side_columns = {
        "leftwards": F.explode(F.lit([True, False])),
        "lanes": F.lit(1).cast("long"),
    }
    longest = load_continuations(
        candidates.withColumns(side_columns), longest_only=True
    )
    full_extensions = scratch.table(
        flag_shared_extensions(scratch.table(longest, "extensions")), "whole-extensions"
    )

    distinct = full_extensions.where("is_first")
    num_lanes = F.ceil(F.col("count") / _SIDES_PER_LANE)
    divergent_lanes = (
        distinct.groupBy("lane")
        .count()
        .where("count > 1")
        .select("lane", num_lanes.alias("lanes"))
    )
    divergent_sides = join_lookup(
        distinct, scratch.table(divergent_lanes, "forks"), "lane"
    )
    partitioned = (
        load_continuations(divergent_sides, longest_only=False)
        .repartition("lane")
        .distinct()
    )
    ordered = partitioned.sortWithinPartitions("lane", "doc", "position")
    partial_extensions = scratch.table(
        ordered.mapInArrow(compare_within_lanes, _EXTENSIONS), "partial-extensions"
    )
    matched_spans = (
        full_extensions.unionByName(
            flag_shared_extensions(partial_extensions.where("NOT is_reached"))
        )
        .unionByName(partial_extensions, allowMissingColumns=True)
        .where("is_reached")
        .select("doc", "position", "start", "end")
    )
    other_aggs = [
        F.max(name).alias(name)
        for name in excerpts.drop(*matched_spans.columns).columns
    ]
    return (
        excerpts.unionByName(matched_spans, allowMissingColumns=True)
        .repartition("doc")
        .groupBy("doc", "position")
        .agg(F.min("start").alias("start"), F.max("end").alias("end"), *other_aggs)
    )


def _build_continuations(
    batch: pa.RecordBatch, width: int, max_extension: int, longest_only: bool
) -> pa.RecordBatch:
    """Extend each excerpt by 1 to `max_extension` words on one side, hashed into new `members`.

    Identical excerpts are salted across `lanes` partition keys per side. Different excerpts or
    sides never share a `lane`.
    """
    words = split_words(batch["text"])
    sides = batch["sides"]
    hashes = words.hashes()
    text_idx = arrays.offsets_to_segment_ids(
        arrays.lengths_to_offsets(sides.value_lengths().to_numpy())
    )
    positions, removed, leftwards, num_lanes = sides.flatten().flatten()
    first_words = words.bounds[text_idx] + positions.to_numpy()
    steps = np.arange(max_extension)
    is_left = leftwards.to_numpy(zero_copy_only=False)
    shifts = np.where(is_left[:, None], -1 - steps, width + steps)
    added_words = first_words[:, None] + shifts
    positional_hashes = arrays.mix64(
        hashes.take(added_words, mode="clip") + shifts.view(np.uint64) * GOLDEN
    )
    excerpt_hashes = hash_windows(hashes, width)[first_words]
    digests = excerpt_hashes[:, None] + positional_hashes.cumsum(axis=1)
    is_selected = (added_words >= words.bounds[text_idx, None]) & (
        added_words < words.bounds[text_idx + 1, None]
    )
    salts = positional_hashes.sum(
        axis=1, where=is_selected
    ) % num_lanes.to_numpy().view(np.uint64)
    if longest_only:
        is_selected &= steps == is_selected.sum(axis=1, keepdims=True) - 1
    side_idx = np.nonzero(is_selected)[0]
    word_idx = added_words[is_selected]
    first = np.minimum(word_idx, first_words[side_idx])
    last = np.maximum(word_idx, first_words[side_idx] + width - 1)
    text_starts = words.text_bounds[text_idx[side_idx]]
    bounds = arrays.lengths_to_offsets(is_selected.sum(axis=1))
    columns = {
        "doc": batch["doc"].take(text_idx),
        "position": positions,
        "removed": removed,
        "leftwards": leftwards,
        "lane": (excerpt_hashes + is_left + salts * GOLDEN).view(np.int64),
        "lanes": num_lanes,
        "starts": arrays.pack_binary_column(
            (words.starts[first] - text_starts).astype(np.int32), bounds
        ),
        "ends": arrays.pack_binary_column(
            (words.ends[last] - text_starts).astype(np.int32), bounds
        ),
        "members": arrays.pack_binary_column(digests[is_selected], bounds),
    }
    return pa.record_batch(columns)


def _select_extensions(
    continuations: pa.RecordBatch, selected: np.ndarray | slice, is_reached: bool
) -> pa.RecordBatch:
    """Return one row per selected element of `members`."""
    members, bounds = arrays.unpack_binary_column(continuations["members"], np.int64)
    row_idx = arrays.offsets_to_segment_ids(bounds)[selected]
    names = ("doc", "position", "removed", "leftwards", "lane")
    columns = {
        **{name: continuations[name].take(row_idx) for name in names},
        "start": arrays.unpack_binary_column(continuations["starts"], np.int32)[0][
            selected
        ],
        "end": arrays.unpack_binary_column(continuations["ends"], np.int32)[0][
            selected
        ],
        "member": members[selected],
        "is_reached": np.full(len(row_idx), is_reached),
    }
    return pa.record_batch(columns)


def _compare_continuations(continuations: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    """Yield each side's longest match in its lane, then the extensions to compare across lanes.

    The batch must contain complete lanes, each sorted in corpus order.
    """
    members, bounds = arrays.unpack_binary_column(continuations["members"], np.int64)
    row_idx = arrays.offsets_to_segment_ids(bounds)
    keys = members + arrays.column_to_numpy(continuations, "lane")[row_idx]
    _, first_idx, counts = np.unique(keys, return_index=True, return_counts=True)
    is_reached = np.ones(len(keys), bool)
    is_reached[first_idx] = (counts > 1) & ~arrays.column_to_numpy(
        continuations, "removed"
    )[row_idx[first_idx]]
    matched = np.flatnonzero(is_reached)
    longest = matched[arrays.find_run_offsets(row_idx[matched])[1:] - 1]
    yield _select_extensions(continuations, longest, is_reached=True)
    unresolved = first_idx[
        arrays.column_to_numpy(continuations, "lanes")[row_idx[first_idx]] > 1
    ]
    yield _select_extensions(continuations, np.sort(unresolved), is_reached=False)


def _find_band_collisions(
    paragraph_groups: DataFrame, scratch: ScratchTables
) -> DataFrame:
    """Return `bucket, member, leader, size` for LSH buckets with more than one paragraph group."""
    buckets = paragraph_groups.select("member", F.explode("bands").alias("bucket"))
    aggregations = F.min("member").alias("leader"), F.count("*").alias("size")
    bucket_stats = buckets.groupBy("bucket").agg(*aggregations)
    shared_buckets = scratch.table(
        bucket_stats.where(F.col("size") > 1), "shared-buckets"
    )
    candidates = bloom_prefilter(buckets, shared_buckets, "bucket")
    return scratch.table(
        join_lookup(candidates, shared_buckets, "bucket"), "collisions"
    )


def _find_verified_edges(
    buckets: DataFrame,
    shingle_sets: DataFrame,
    threshold: Fraction,
    scratch: ScratchTables,
) -> DataFrame:
    """Return edges with the same connected components as all similar pairs that share a bucket.

    Each member is first compared with its bucket's leader, which resolves large groups of
    near-duplicates in linear time. Only members left outside a bucket's largest component are then
    compared with every other member.
    """
    pairs = (
        buckets.where(F.col("member") != F.col("leader"))
        .select("member", "leader")
        .distinct()
    )
    leader_pairs = scratch.table(pairs.join(shingle_sets, "member"), "leader-pairs")
    overlap = F.size(F.array_intersect("tokens", "leading")).cast("long")
    total_size = F.size("tokens").cast("long") + F.size("leading")
    leader_edges = (
        join_lookup(leader_pairs, shingle_sets.toDF("leader", "leading"), "leader")
        .where(meets_threshold(threshold, overlap, total_size))
        .select("member", F.col("leader").alias("other"))
    )
    components = connected_components(leader_edges, scratch)

    assignments = scratch.table(
        buckets.where(F.col("size") > 2)
        .join(components, "member", "left")
        .select("bucket", "member", F.nvl("component", "member").alias("component")),
        "placed-collisions",
    )
    multi_component_buckets = (
        assignments.groupBy("bucket", "component")
        .count()
        .groupBy("bucket")
        .agg(
            F.max(F.struct("count", "component")).alias("largest"),
            F.count("*").alias("parts"),
        )
        .where(F.col("parts") > 1)
    )
    unresolved = scratch.table(
        join_lookup(assignments, multi_component_buckets, "bucket")
        .join(shingle_sets, "member")
        .withColumn("settled", F.col("component") == F.col("largest.component"))
        .select("bucket", "member", "tokens", "settled"),
        "undecided-collisions",
    )

    def find_tile_edges(tiles: pa.RecordBatch) -> pa.RecordBatch:
        return build_spanning_edges(
            arrays.column_to_numpy(tiles, "member"),
            find_similar_pairs(tiles, threshold),
        )

    tiled = assign_sets_to_tiles(unresolved, "bucket", scratch, F.col("settled"))
    return map_tiles(tiled, find_tile_edges, EDGE_SCHEMA).union(components)
