"""Find and remove benchmark passages in training documents using a suffix automaton."""

import pickle
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from flowgauge.llm.automaton import (
    UNBOUNDED,
    SEPARATOR,
    ROOT,
    SuffixAutomaton,
    build_automaton,
)
from flowgauge.llm.common import arrays
from flowgauge.llm.common.arrays import Batches
from flowgauge.llm.common.documents import DOC_TYPE, select_keyed_text, document_key
from flowgauge.llm.common.spans import remove_spans
from flowgauge.llm.common.words import Words, split_words
from flowgauge.scale.sizes import spread_by
from flowgauge.sources.files import (
    append_parquet,
    materialize,
    read_parquet,
    new_scratch_path,
    staged,
)

_PART_BYTES = 2**18
_INDEX_PARTS = "block long, part long, content binary"
_SPAN_FIELDS = "first_word", "end_word", "start", "end"
_HITS = (
    f"doc {DOC_TYPE}, n_words long, longest_match long, item_ids array<string>,"
    " spans array<struct<first_word: long, end_word: long, start: long, end: long>>"
)


class _WindowIndex(NamedTuple):
    """Index of the distinct word windows (n-grams) in a block, sorted by automaton end state."""

    vocabulary: np.ndarray
    nearest_state: np.ndarray
    state_bounds: np.ndarray
    lengths: np.ndarray
    item_bounds: np.ndarray
    item_ids: pa.Array


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    *,
    window_words: int = 10,
    block_bytes: int = 2**22,
) -> DataFrame:
    """Find passages that match `window_words` consecutive words of a benchmark item.

    Items shorter than `window_words` must match in full. `benchmark` has columns `item_id, text`.
    Executors index the items in blocks of about `block_bytes` and write out the automata. The
    automata are broadcast one at a time, with one corpus scan each. Words are alphanumeric
    sequences, compared by 64-bit hash after ASCII lowercasing.

    Returns one row per distinct document: `doc_id`, `n_words`, `n_hit` (words covered by any
    match), `longest_match` (in words), `item_ids` (sorted as strings), `spans` (word and byte
    offsets) and `doc`. Null and empty texts have no words and never match. An item with a null ID
    still produces matches but is omitted from `item_ids`.
    """
    if window_words < 1:
        raise ValueError("a window has at least one word")
    corpus = select_keyed_text(docs)
    folder = new_scratch_path(docs.sparkSession, "block-hits")
    with staged(
        _build_block_indexes(benchmark, window_words, block_bytes), "benchmark-indexes"
    ) as indexes:
        for (block,) in indexes.select("block").distinct().collect():
            _scan_corpus(
                corpus,
                indexes.where(F.col("block") == block),
                folder,
                with_clean=block == 0,
            )

    def merge_arrays(name: str) -> Column:
        return F.sort_array(F.flatten(F.collect_set(name)))

    return (
        read_parquet(docs.sparkSession, folder, _HITS)
        .groupBy("doc")
        .agg(
            F.max("n_words").alias("n_words"),
            F.max("longest_match").alias("longest_match"),
            F.array_distinct(merge_arrays("item_ids")).alias("item_ids"),
            merge_arrays("spans").alias("spans"),
        )
        .withColumn("n_hit", _count_covered_words(F.col("spans")))
        .select(
            "doc.doc_id",
            "n_words",
            "n_hit",
            "longest_match",
            "item_ids",
            "spans",
            "doc",
        )
    )


def decontaminate(
    docs: DataFrame,
    benchmark: DataFrame,
    *,
    window_words: int = 10,
    max_coverage: float = 0.2,
) -> DataFrame:
    """Remove benchmark passages and drop heavily contaminated documents.

    A document is dropped if its fraction of matched words exceeds `max_coverage`, so zero drops
    every document with a match. The result has the same columns as `docs`, and only `text` is
    modified. Unmatched rows pass through unchanged, including null texts and duplicate rows.
    """
    contaminated = find_contamination(docs, benchmark, window_words=window_words).where(
        "n_hit > 0"
    )
    should_drop = F.col("n_hit") > max_coverage * F.col("n_words")
    hits = materialize(
        contaminated.select("doc", "spans", should_drop.alias("is_lost")),
        "benchmark-hits",
    )
    keyed_docs = docs.select(document_key().alias("doc"), F.struct("*").alias("row"))
    if max_coverage <= 0:
        return keyed_docs.join(hits, "doc", "left_anti").select("row.*")
    cleaned_row = F.col("row").withField(
        "text", remove_spans(F.col("row.text"), F.col("spans"))
    )
    retained_docs = keyed_docs.join(hits, "doc", "left").where(
        ~F.coalesce("is_lost", F.lit(False))
    )
    return retained_docs.select(cleaned_row.alias("row")).select("row.*")


def _build_block_indexes(
    benchmark: DataFrame, window_words: int, block_bytes: int
) -> DataFrame:
    """Build a serialised index for each block, split into parts. Block 0 always exists."""

    def build_index_parts(items: pa.Table) -> pa.Table:
        payload = pickle.dumps(
            [tuple(part) for part in _build_index(items, window_words)]
        )
        starts = range(0, len(payload), _PART_BYTES)
        parts = [payload[start : start + _PART_BYTES] for start in starts]
        block = pa.repeat(items["block"][0], len(parts))
        return pa.table(
            {"block": block, "part": np.arange(len(parts)), "content": parts}
        )

    items = benchmark.select(
        [F.col(name).cast("string") for name in ("item_id", "text")]
    )
    items = items.distinct()
    item_bytes = F.octet_length(F.concat_ws(" ", "item_id", "text"))
    num_blocks = (items.agg(F.sum(item_bytes)).first()[0] or 0) // block_bytes + 1
    bucketed_items = items.withColumn(
        "block", F.pmod(F.xxhash64("item_id", "text"), F.lit(num_blocks))
    )
    placeholder = benchmark.sparkSession.range(1, numPartitions=1).toDF("block")
    blocks = spread_by(
        bucketed_items.unionByName(placeholder, allowMissingColumns=True), "block"
    )
    return blocks.groupBy("block").applyInArrow(build_index_parts, _INDEX_PARTS)


def _scan_corpus(
    corpus: DataFrame, index_parts: DataFrame, folder: str, with_clean: bool
) -> None:
    """Append one block's matches to `folder`, including unmatched documents if `with_clean`."""
    payload = b"".join(
        row.content for row in sorted(index_parts.select("part", "content").collect())
    )
    broadcast_index = corpus.sparkSession.sparkContext.broadcast(payload)

    def scan_partition(batches: Batches) -> Iterator[pa.RecordBatch]:
        index_arrays = pickle.loads(broadcast_index.value)
        automaton = SuffixAutomaton(*index_arrays[0])
        windows = _WindowIndex(*index_arrays[1])
        for batch in arrays.split_text_batches(batches, arrays.LARGE_PORTION):
            yield _hits(batch, automaton, windows)

    hits = corpus.mapInArrow(scan_partition, _HITS)
    try:
        append_parquet(hits if with_clean else hits.where(F.size("spans") > 0), folder)
    finally:
        broadcast_index.destroy()


def _build_index(
    items: pa.Table, window_words: int
) -> tuple[SuffixAutomaton, _WindowIndex]:
    words = split_words(items["text"].combine_chunks())
    vocabulary, symbols = np.unique(words.hashes(), return_inverse=True)
    automaton = build_automaton(
        item.tolist() for item in np.split(symbols, words.bounds[1:-1])
    )

    states, lengths = _match_segments(
        automaton, symbols, words.bounds, at_most=window_words
    )
    item_idx = arrays.offsets_to_segment_ids(words.bounds)
    is_window_end = lengths == np.minimum(np.diff(words.bounds), window_words)[item_idx]
    keys = (states.astype(np.int64) << 32 | lengths)[is_window_end]
    order = np.argsort(keys)
    item_bounds = arrays.find_run_offsets(keys[order])
    states, lengths = np.divmod(keys[order][item_bounds[:-1]], 2**32)
    return automaton, _WindowIndex(
        vocabulary=vocabulary,
        nearest_state=automaton.nearest(states),
        state_bounds=np.searchsorted(states, np.arange(len(automaton.link) + 1)),
        lengths=lengths,
        item_bounds=item_bounds,
        item_ids=items["item_id"].combine_chunks().take(item_idx[is_window_end][order]),
    )


def _match_segments(
    automaton: SuffixAutomaton,
    symbols: np.ndarray,
    offsets: np.ndarray,
    at_most: int = UNBOUNDED,
) -> tuple[np.ndarray, np.ndarray]:
    """Match each segment of `symbols` against the automaton independently."""
    delimited = np.insert(symbols, offsets[:-1], SEPARATOR)
    states, lengths = automaton.stream(delimited, at_most)
    return states[delimited != SEPARATOR], lengths[delimited != SEPARATOR]


def _find_occurrences(
    words: Words, automaton: SuffixAutomaton, windows: _WindowIndex
) -> np.ndarray:
    """Return a (3, n) array of last word index, window index and longest match per occurrence."""
    symbols = arrays.lookup_indices(windows.vocabulary, words.hashes())
    # A match cannot span an out-of-vocabulary word, so skip runs shorter than the smallest window.
    run_offsets = arrays.find_run_offsets(
        np.where(symbols == SEPARATOR, -1, arrays.offsets_to_segment_ids(words.bounds))
    )
    starts = run_offsets[:-1]
    sizes = np.diff(run_offsets)
    is_candidate = (symbols[starts] != SEPARATOR) & (
        sizes >= windows.lengths.min(initial=len(symbols))
    )
    positions = arrays.concat_ranges(starts[is_candidate], sizes[is_candidate])
    candidate_offsets = arrays.lengths_to_offsets(sizes[is_candidate])
    states, match_lengths = _match_segments(
        automaton, symbols[positions], candidate_offsets
    )

    occurrences = [np.empty((3, 0), np.int64)]
    active_idx = np.arange(len(states))
    states = windows.nearest_state[states]
    while (has_windows := states != ROOT).any():
        active_idx = active_idx[has_windows]
        states = states[has_windows]
        counts = windows.state_bounds[states + 1] - windows.state_bounds[states]
        match_idx = np.repeat(active_idx, counts)
        window_idx = arrays.concat_ranges(windows.state_bounds[states], counts)
        is_full_match = windows.lengths[window_idx] <= match_lengths[match_idx]
        occurrences.append(
            np.stack([positions[match_idx], window_idx, match_lengths[match_idx]])[
                :, is_full_match
            ]
        )
        states = windows.nearest_state[automaton.link[states]]
    return np.hstack(occurrences)


def _hits(
    batch: pa.RecordBatch, automaton: SuffixAutomaton, windows: _WindowIndex
) -> pa.RecordBatch:
    words = split_words(batch["text"])
    last_word, window_idx, match_lengths = _find_occurrences(words, automaton, windows)
    doc_idx = words.text_at(words.starts[last_word])
    longest_match = np.zeros(len(batch), np.int64)
    np.maximum.at(longest_match, doc_idx, match_lengths)

    hit_docs, hit_windows = np.divmod(
        arrays.count_unique(doc_idx << 32 | window_idx)[0], 2**32
    )
    item_ids = [[] for _ in range(len(batch))]
    doc_offsets = arrays.find_run_offsets(hit_docs)
    for row, doc_windows in zip(
        hit_docs[doc_offsets[:-1]], np.split(hit_windows, doc_offsets[1:-1])
    ):
        starts = windows.item_bounds[doc_windows]
        matched_ids = windows.item_ids.take(
            arrays.concat_ranges(starts, windows.item_bounds[doc_windows + 1] - starts)
        )
        item_ids[row] = matched_ids.unique().drop_null().to_pylist()
    columns = {
        "doc": batch["doc"],
        "n_words": np.diff(words.bounds),
        "longest_match": longest_match,
        "item_ids": pa.array(item_ids, pa.list_(pa.string())),
        "spans": _merge_spans(
            words, last_word + 1 - windows.lengths[window_idx], last_word + 1
        ),
    }
    return pa.record_batch(columns)


def _merge_spans(words: Words, starts: np.ndarray, ends: np.ndarray) -> pa.ListArray:
    """Merge overlapping word ranges and group them by document."""
    starts, ends = np.sort(starts), np.sort(ends)
    is_gap = np.ones(len(starts) + 1, bool)
    is_gap[1:-1] = starts[1:] >= ends[:-1]
    starts = starts[is_gap[:-1]]
    ends = ends[is_gap[1:]]
    doc_idx = words.text_at(words.starts[starts])
    word_offsets = starts - words.bounds[doc_idx], ends - words.bounds[doc_idx]
    doc_starts = words.text_bounds[doc_idx]
    byte_offsets = words.starts[starts] - doc_starts, words.ends[ends - 1] - doc_starts
    spans = pa.StructArray.from_arrays([*word_offsets, *byte_offsets], _SPAN_FIELDS)
    return arrays.to_list_column(
        spans, np.searchsorted(doc_idx, np.arange(len(words.bounds)))
    )


def _count_covered_words(spans: Column) -> Column:
    """Count the words covered by sorted spans. Spans from different blocks may overlap."""

    def add_span(acc: Column, span: Column) -> Column:
        max_end = F.greatest(acc["reached"], span["end_word"])
        newly_covered = max_end - F.greatest(acc["reached"], span["first_word"])
        return F.struct(
            max_end.alias("reached"), (acc["words"] + newly_covered).alias("words")
        )

    zero = F.lit(0).cast("long")
    return F.aggregate(
        spans, F.struct(zero.alias("reached"), zero.alias("words")), add_span
    )["words"]
