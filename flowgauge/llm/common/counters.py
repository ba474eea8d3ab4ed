"""Aggregate corpus-wide counts into a fixed number of slots, so the result can be broadcast."""

import math
from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from flowgauge.llm.common.arrays import (
    Batches,
    find_run_offsets,
    pack_binary_column,
    split_text_batches,
    unpack_binary_column,
)

Increments = tuple[np.ndarray, np.ndarray | int]

_SLOTS_PER_BLOCK = 4096
_BLOCK_SCHEMA = "block long, slots binary, amounts binary"


def count_into_slots(
    texts: DataFrame,
    num_slots: int,
    increments_fn: Callable[[pa.RecordBatch], Iterable[Increments]],
) -> np.ndarray:
    """Sum the (slots, amounts) pairs that `increments_fn` returns for each batch of texts.

    Each task computes partial sums, which are shuffled by block and merged. Only the totals are
    collected to the driver, as float32: four bytes per slot regardless of corpus size.
    """
    shape = -(-num_slots // _SLOTS_PER_BLOCK), _SLOTS_PER_BLOCK

    def compute_partial_sums(batches: Batches) -> Iterator[pa.RecordBatch]:
        increments = (
            pair
            for batch in split_text_batches(batches)
            for pair in increments_fn(batch)
        )
        yield _encode_blocks(_sum_increments(increments, num_slots))

    def merge_partial_sums(batches: Batches) -> Iterator[pa.RecordBatch]:
        sums = _sum_increments(map(_decode_blocks, batches), math.prod(shape)).reshape(
            shape
        )
        nonzero_blocks = np.flatnonzero(sums.any(axis=1))
        rows = pa.array(
            map(bytes, sums[nonzero_blocks].astype(np.float32)), pa.binary()
        )
        yield pa.record_batch({"block": nonzero_blocks, "totals": rows})

    partial_sums = texts.mapInArrow(compute_partial_sums, _BLOCK_SCHEMA).repartition(
        "block"
    )
    totals = np.zeros(shape, np.float32)
    for block, row in partial_sums.mapInArrow(
        merge_partial_sums, "block long, totals binary"
    ).collect():
        totals[block] = np.frombuffer(row, np.float32)
    return totals.ravel()[:num_slots]


def hash_to_slot(hashes: np.ndarray, num_slots: int) -> np.ndarray:
    """Map each hash to a slot index. `num_slots` must be a power of two."""
    return (hashes & (num_slots - 1)).astype(np.int64)


def _sum_increments(increments: Iterable[Increments], num_slots: int) -> np.ndarray:
    totals = np.zeros(num_slots, np.int64)
    for slots, amounts in increments:
        np.add.at(totals, slots, amounts)
    return totals


def _encode_blocks(totals: np.ndarray) -> pa.RecordBatch:
    nonzero_slots = np.flatnonzero(totals != 0)
    blocks = nonzero_slots // _SLOTS_PER_BLOCK
    offsets = find_run_offsets(blocks)
    slots = pack_binary_column(nonzero_slots.astype(np.int32), offsets)
    amounts = pack_binary_column(totals[nonzero_slots], offsets)
    return pa.record_batch(
        {"block": blocks[offsets[:-1]], "slots": slots, "amounts": amounts}
    )


def _decode_blocks(batch: pa.RecordBatch) -> Increments:
    return (
        unpack_binary_column(batch["slots"], np.int32)[0],
        unpack_binary_column(batch["amounts"], np.int64)[0],
    )
