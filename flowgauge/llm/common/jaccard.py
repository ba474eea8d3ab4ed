"""Exact Jaccard similarity of token sets, using integer arithmetic for threshold checks."""

from collections.abc import Iterator
from fractions import Fraction
from itertools import pairwise
from typing import TypeVar

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from flowgauge.llm.common.arrays import (
    lengths_to_offsets,
    find_run_offsets,
    column_to_numpy,
    offsets_to_segment_ids,
    portions,
)
from flowgauge.llm.common.tiles import assign_tiles, should_compare_in_tile
from flowgauge.sources.files import ScratchTables

Counts = TypeVar("Counts", Column, np.ndarray)

_BLOCK_SETS = 128
_TOKENS_PER_EXTRA_SET = 1024
_MATRIX_CELLS = 2**22
_SMALL_TILE_SETS = 32


def exact_threshold(threshold: float) -> Fraction:
    """Convert a similarity threshold to a fraction, so that pairs exactly at it always match."""
    if not 0 < threshold <= 1:
        raise ValueError("the similarity threshold must lie in (0, 1]")
    return Fraction(threshold).limit_denominator(10**6)


def meets_threshold(threshold: Fraction, overlap: Counts, size_sum: Counts) -> Counts:
    """Check whether two sets meet the Jaccard threshold, given their overlap and summed sizes."""
    return overlap * threshold.denominator >= (size_sum - overlap) * threshold.numerator


def assign_sets_to_tiles(
    token_sets: DataFrame,
    group_col: str,
    scratch: ScratchTables,
    settled: Column | None = None,
) -> DataFrame:
    """Assign each group's `member, tokens` rows to tiles small enough for `find_similar_pairs`."""
    weight = 1 + F.size("tokens") / _TOKENS_PER_EXTRA_SET
    return assign_tiles(
        token_sets, group_col, scratch, _BLOCK_SETS, weight=weight, settled=settled
    )


def find_similar_pairs(
    tiles: pa.RecordBatch, threshold: Fraction, unless_sharing: str | None = None
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the row indices of pairs within each tile whose `tokens` meet the Jaccard threshold.

    Pairs are skipped if their sets in the `unless_sharing` column intersect.
    """
    tokens, offsets = _flatten_sets(tiles["tokens"])
    skip_keys, skip_offsets = (
        _flatten_sets(tiles[unless_sharing]) if unless_sharing else (None, 0 * offsets)
    )
    sizes = np.diff(offsets)
    skip_counts = np.diff(skip_offsets)
    sides = column_to_numpy(tiles, "side")
    tile_ids = column_to_numpy(tiles, "tile")
    tile_offsets = find_run_offsets(tile_ids)
    for chunk in portions(np.diff(tile_offsets), _SMALL_TILE_SETS):
        start = tile_offsets[chunk.start]
        end = tile_offsets[chunk.stop]
        chunk_sizes = sizes[start:end]
        chunk_sides = sides[start:end]
        chunk_tiles = tile_ids[start:end]
        overlaps = _compute_intersection_sizes(
            tokens[offsets[start] : offsets[end]], chunk_sizes
        )
        is_match = meets_threshold(
            threshold, overlaps, chunk_sizes[:, None] + chunk_sizes
        )
        is_match &= (chunk_tiles[:, None] == chunk_tiles) & should_compare_in_tile(
            chunk_sides[:, None], chunk_sides
        )
        if skip_offsets[end] > skip_offsets[start]:
            chunk_skip_keys = skip_keys[skip_offsets[start] : skip_offsets[end]]
            is_match &= (
                _compute_intersection_sizes(chunk_skip_keys, skip_counts[start:end])
                == 0
            )
        left, right = np.nonzero(is_match)
        yield start + left[left < right], start + right[left < right]


def _flatten_sets(sets: pa.ListArray) -> tuple[np.ndarray, np.ndarray]:
    return sets.flatten().to_numpy(), lengths_to_offsets(
        sets.value_lengths().to_numpy()
    )


def _compute_intersection_sizes(tokens: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Compute pairwise set intersection sizes as a product of incidence matrices."""
    order = np.argsort(tokens)
    token_counts = np.diff(find_run_offsets(tokens[order]))
    rows = offsets_to_segment_ids(lengths_to_offsets(sizes))[order][
        np.repeat(token_counts > 1, token_counts)
    ]
    columns = offsets_to_segment_ids(lengths_to_offsets(token_counts[token_counts > 1]))
    max_columns = _MATRIX_CELLS // len(sizes)
    overlaps = np.zeros((len(sizes), len(sizes)), np.int64)
    for start, end in pairwise(find_run_offsets(columns // max_columns).tolist()):
        incidence = np.zeros(
            (len(sizes), columns[end - 1] % max_columns + 1), np.float32
        )
        incidence[rows[start:end], columns[start:end] % max_columns] = 1
        overlaps += (incidence @ incidence.T).astype(np.int64)
    return overlaps
