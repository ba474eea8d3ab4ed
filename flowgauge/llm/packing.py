"""Pack documents into sequences with their lexical neighbours (Staniszewski et al., 2023)."""

import math
from collections.abc import Iterator
from itertools import chain, islice
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flowgauge.llm.bm25 import compute_term_weights
from flowgauge.llm.common import arrays
from flowgauge.llm.common.arrays import Batches
from flowgauge.llm.common.counters import Increments, count_into_slots, hash_to_slot
from flowgauge.llm.common.documents import select_keyed_text
from flowgauge.llm.common.words import split_words
from flowgauge.llm.retrieval import find_top_neighbours
from flowgauge.llm.tokenizing import Encoder, get_token_id_dtype
from flowgauge.sources.files import (
    append_parquet,
    materialize,
    partly_staged,
    read_parquet,
    staged,
    temporary_folder,
)

_SEQUENCES_PER_SHARD = 2**32
_PORTIONS_ENCODED_TOGETHER = 48
# These limits bound memory use per search. Seeds with too few hits are retried in a later search.
_HITS_PER_SEARCH = 2**21
_SEED_TOKENS_PER_SEARCH = 2**24
_FIRST_DEPTH = 256
_DOCUMENTS_LISTED_AT_ONCE = 2**14
# A search assigns whole files to tasks, so smaller files reduce skew.
_DOCUMENTS_PER_FILE = 2**12
# `monotonically_increasing_id` starts each partition at a multiple of this.
_IDS_PER_PARTITION = 2**33
_ENCODED = (
    "draw long, doc_id long, size long, doc_tokens long, tokens binary, terms binary,"
    " weights binary"
)
_TOKEN_COLUMNS = "row", "doc_id", "tokens"
_INDEX_COLUMNS = "row", "draw", "size", "doc_tokens", "terms", "weights"
_PLACES = (
    "row long, seed_row long, start long, length long, sequence_id long, offset long,"
    " relevance double"
)
_PIECES = (
    "doc_id long, start long, length long, doc_tokens long, sequence_id long, offset long,"
    " seed_id long, relevance double, token_ids binary"
)


class _BagsOfWords(NamedTuple):
    """Distinct terms, term counts and text length for each text in a batch."""

    terms: np.ndarray
    counts: np.ndarray
    bounds: np.ndarray
    lengths: np.ndarray
    sizes: np.ndarray


class _CorpusStatistics(NamedTuple):
    """Corpus-level statistics for BM25 weighting and sharding."""

    frequencies: np.ndarray
    text_bytes: int
    documents: int
    mean_length: float


def pack_by_retrieval(
    docs: DataFrame,
    tokenizer: str,
    *,
    end_id: int,
    window: int = 2048,
    shard_bytes: int = 2**22,
    frequency_bits: int = 22,
) -> DataFrame:
    """Fill each sequence of `window` tokens with a seed document and its top unused neighbours.

    `tokenizer` is a byte-level BPE definition, and `end_id` is appended to every document. A seed's
    full text is the BM25 query, scored against every unused document in shards of about
    `shard_bytes` of text, so the cost is quadratic in corpus size. Document frequencies are counted
    in 2 ** `frequency_bits` hash slots. A neighbour that overflows a sequence is split; its
    remainder counts as unused and is prioritised as a seed. Only the last sequence can be partial.
    The low 32 bits of `sequence_id` number the sequences in fill order, and the high bits assign
    them round-robin to shards of about `shard_bytes`.

    Returns one row per piece: `doc_id`, its `start` and `length` within the document's
    `doc_tokens`, `sequence_id`, `offset`, the sequence's `seed_id`, the BM25 `relevance` to that
    seed (null for the seed), and `token_ids` as little-endian 32-bit integers. Every input row is
    packed, including duplicates and null ids. A null or empty text is encoded as just `end_id`.
    """
    if window < 1 or shard_bytes < 1:
        raise ValueError("window and shard_bytes must be positive")
    spark = docs.sparkSession
    token_dtype = np.promote_types(
        get_token_id_dtype(tokenizer), np.min_scalar_type(end_id)
    )
    corpus = select_keyed_text(docs).select(
        "doc.doc_id",
        F.xxhash64("doc").alias("draw"),
        F.make_valid_utf8("text").alias("text"),
    )
    corpus_stats = _compute_corpus_statistics(corpus.select("text"), 2**frequency_bits)
    if not corpus_stats.documents:
        return spark.createDataFrame([], _PIECES)
    broadcast_state = spark.sparkContext.broadcast((tokenizer, tuple(corpus_stats)))
    num_shards = corpus_stats.text_bytes // shard_bytes + 1
    del corpus_stats

    def encode_documents(batches: Batches) -> Iterator[pa.RecordBatch]:
        encoder = Encoder(broadcast_state.value[0])
        stats = _CorpusStatistics(*broadcast_state.value[1])
        chunks = arrays.split_text_batches(batches, arrays.LARGE_PORTION)
        while group := list(islice(chunks, _PORTIONS_ENCODED_TOGETHER)):
            for batch, (ids, bounds) in zip(
                group, encoder.encode([chunk["text"] for chunk in group])
            ):
                terminated_ids = np.insert(ids.astype(token_dtype), bounds[1:], end_id)
                tokens = arrays.pack_binary_column(
                    terminated_ids, bounds + np.arange(len(bounds))
                )
                yield _with_term_weights(batch, tokens, np.diff(bounds) + 1, stats)
        # This worker runs searches next, and NumPy cannot reuse memory held by Arrow's pool.
        pa.default_memory_pool().release_unused()

    def split_documents(batches: Batches) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes = pc.binary_length(batch["tokens"]).to_numpy()
            for row_slice in arrays.portions(sizes, arrays.LARGE_PORTION):
                yield _build_pieces(batch[row_slice], token_dtype)

    encoded = corpus.mapInArrow(encode_documents, _ENCODED).withColumn(
        "row", F.monotonically_increasing_id()
    )
    # The index is about as large as the tokens, so deleting it frees space for their shuffle.
    staging = partly_staged(
        encoded, "encoded", _TOKEN_COLUMNS, _INDEX_COLUMNS, _DOCUMENTS_PER_FILE
    )
    with staging as (tokens, index), temporary_folder(spark, "places") as folder:
        broadcast_state.destroy()
        for placement_table in _generate_placements(
            index, window, shard_bytes, num_shards
        ):
            append_parquet(
                spark.createDataFrame(placement_table, _PLACES).coalesce(1), folder
            )
        placements = read_parquet(spark, folder, _PLACES)
        seeds = tokens.select("row", "doc_id").toDF("seed_row", "seed_id")
        placement = F.struct(
            "start", "length", "sequence_id", "offset", "seed_id", "relevance"
        )
        by_row = placements.join(seeds, "seed_row").groupBy("row")
        placements = materialize(
            by_row.agg(F.collect_list(placement).alias("places")), "document-places"
        )
    return tokens.join(placements, "row").mapInArrow(split_documents, _PIECES)


def build_training_sequences(
    pieces: DataFrame, *, pad_id: int, window: int = 2048
) -> DataFrame:
    """Assemble pieces into `sequence_id, doc_ids, lengths, token_ids`, padded to `window` ids."""
    sorted_pieces = F.sort_array(
        F.collect_list(F.struct("offset", "doc_id", "length", "token_ids"))
    )
    concatenated = F.aggregate(
        "pieces.token_ids", F.lit(b""), lambda acc, x: F.concat(acc, x)
    )
    padded = F.rpad(concatenated, 4 * window, F.lit(pad_id.to_bytes(4, "little")))
    return (
        pieces.groupBy("sequence_id")
        .agg(sorted_pieces.alias("pieces"))
        .select("sequence_id", "pieces.doc_id", "pieces.length", padded)
        .toDF("sequence_id", "doc_ids", "lengths", "token_ids")
    )


def _build_bags_of_words(batch: pa.RecordBatch) -> _BagsOfWords:
    words = split_words(batch["text"])
    terms, counts, bounds = arrays.count_unique_per_segment(
        words.hashes().astype(np.uint32), words.bounds
    )
    return _BagsOfWords(
        terms, counts, bounds, np.diff(words.bounds), np.diff(words.text_bounds)
    )


def _compute_corpus_statistics(texts: DataFrame, slots: int) -> _CorpusStatistics:
    def generate_increments(batch: pa.RecordBatch) -> Iterator[Increments]:
        bags = _build_bags_of_words(batch)
        yield hash_to_slot(bags.terms, slots), 1
        yield slots + np.arange(3), np.array(
            [len(batch), bags.lengths.sum(), bags.sizes.sum()]
        )

    totals = count_into_slots(texts, slots + 3, generate_increments)
    frequencies, (num_docs, num_words, text_bytes) = np.split(totals, [slots])
    return _CorpusStatistics(
        frequencies=frequencies,
        text_bytes=int(text_bytes),
        documents=int(num_docs),
        mean_length=float(max(num_words, 1) / max(num_docs, 1)),
    )


def _with_term_weights(
    batch: pa.RecordBatch,
    tokens: pa.Array,
    lengths: np.ndarray,
    stats: _CorpusStatistics,
) -> pa.RecordBatch:
    """Build an encoded batch with each document's tokens and BM25 term weights."""
    bags = _build_bags_of_words(batch)
    relative_lengths = (bags.lengths / stats.mean_length).astype(np.float32)
    weights = compute_term_weights(
        bags.counts.astype(np.float32),
        np.repeat(relative_lengths, np.diff(bags.bounds)),
        stats.frequencies[hash_to_slot(bags.terms, len(stats.frequencies))],
        stats.documents,
    )
    columns = {
        "draw": batch["draw"],
        "doc_id": batch["doc_id"],
        "size": bags.sizes,
        "doc_tokens": lengths.astype(np.int64),
        "tokens": tokens,
        "terms": arrays.pack_binary_column(bags.terms, bags.bounds),
        "weights": arrays.pack_binary_column(weights.astype(np.float16), bags.bounds),
    }
    return pa.record_batch(columns)


class _RowIdMapper:
    """Maps `row` ids to and from contiguous 32-bit positions using per-partition row counts."""

    def __init__(self, df: DataFrame) -> None:
        counts = df.groupBy(F.expr(f"`row` div {_IDS_PER_PARTITION}")).count().collect()
        self._bounds = arrays.lengths_to_offsets(
            np.bincount(*zip(*counts)).astype(np.int64)
        )

    def positions(self, batch: pa.RecordBatch) -> np.ndarray:
        """Return the global position of each row in the batch."""
        partitions, offsets = np.divmod(
            arrays.column_to_numpy(batch, "row"), _IDS_PER_PARTITION
        )
        return (self._bounds[partitions] + offsets).astype(np.uint32)

    def at(self, positions: np.ndarray) -> np.ndarray:
        """Return the row id at each position."""
        partitions = np.searchsorted(self._bounds, positions, "right") - 1
        return partitions * _IDS_PER_PARTITION + positions - self._bounds[partitions]


class _SequencePacker:
    """Packs sequences one at a time, tracking each document's remaining token count in `left`."""

    def __init__(self, remaining_tokens: np.ndarray, window: int) -> None:
        self.left, self._window = remaining_tokens, window
        # Start offset of each split document's remainder. Stays small, as these are the next seeds.
        self._rests: dict[int, int] = {}
        self._sequences, self._placed = 0, []

    def next_seeds(self, depth: int) -> np.ndarray:
        """Select the seeds for the next search, split documents first."""
        # Beyond this limit, most seeds would be consumed as neighbours before being processed.
        max_seeds = max(
            int(self.left.sum()) // (2 * self._window), math.isqrt(_HITS_PER_SEARCH)
        )
        num_seeds = max(min(max_seeds, _HITS_PER_SEARCH // depth), 1)
        seeds = list(
            islice(chain(sorted(self._rests), self._whole_documents()), num_seeds)
        )
        lengths = self.left[seeds] + [self._rests.get(seed, 0) for seed in seeds]
        return np.array(seeds[next(arrays.portions(lengths, _SEED_TOKENS_PER_SEARCH))])

    def pack(
        self, seeds: np.ndarray, neighbours: np.ndarray, scores: np.ndarray
    ) -> tuple[list[tuple], int]:
        """Return the new placements and the number of seeds deferred for lack of neighbours."""
        is_exhaustive = neighbours.shape[1] == np.count_nonzero(self.left)
        seed_to_index = {seed: index for index, seed in enumerate(seeds.tolist())}
        self._placed, deferred = [], set()
        for seed in seed_to_index:
            self._fill_alone(seed)
            while seed in seed_to_index and self.left[seed]:
                candidates = neighbours[seed_to_index[seed]]
                capacity = self._window - int(self.left[seed])
                available = np.flatnonzero(
                    (self.left[candidates] > 0) & (candidates != seed)
                )
                num_needed = (
                    np.searchsorted(
                        np.cumsum(self.left[candidates[available]]), capacity
                    )
                    + 1
                )
                if num_needed > len(available) and not is_exhaustive:
                    deferred.add(seed)
                    break
                members = [seed, *candidates[available[:num_needed]].tolist()]
                self._fill(
                    members,
                    [
                        0.0,
                        *scores[seed_to_index[seed], available[:num_needed]].tolist(),
                    ],
                )
                seed = members[-1]
                self._fill_alone(seed)
        return self._placed, len(deferred)

    def _whole_documents(self) -> Iterator[int]:
        for start in range(0, len(self.left), _DOCUMENTS_LISTED_AT_ONCE):
            unused = start + np.flatnonzero(
                self.left[start : start + _DOCUMENTS_LISTED_AT_ONCE]
            )
            yield from (
                document for document in unused.tolist() if document not in self._rests
            )

    def _fill_alone(self, document: int) -> None:
        while self.left[document] >= self._window:
            self._fill([document], [0.0])

    def _fill(self, members: list[int], scores: list[float]) -> None:
        offset = 0
        for member, score in zip(members, scores):
            start = self._rests.pop(member, 0)
            length = min(int(self.left[member]), self._window - offset)
            self._placed.append(
                (member, members[0], start, length, self._sequences, offset, score)
            )
            self.left[member] -= length
            if self.left[member]:
                self._rests[member] = start + length
            offset += length
        self._sequences += 1


def _generate_placements(
    encoded: DataFrame, window: int, shard_bytes: int, num_shards: int
) -> Iterator[pa.Table]:
    """Alternate between retrieval and packing until every token is assigned to a sequence.

    Each search retrieves the top unused documents for a batch of seeds. Even if earlier seeds
    consume some of a seed's results, its top remaining result is still the best in the corpus.
    Seeds that exhaust their results are deferred without consuming any. If many are deferred, the
    next search retrieves more results for fewer seeds.

    Apart from the current search's seeds and results, only a position and a token count per
    document are held in memory.
    """
    ids = _RowIdMapper(encoded)
    positions, lengths = _collect_in_shuffled_order(encoded, ids)
    broadcast_indices = encoded.sparkSession.sparkContext.broadcast(
        _invert_permutation(positions)
    )

    def get_doc_indices(batch: pa.RecordBatch) -> np.ndarray:
        return broadcast_indices.value[ids.positions(batch)]

    def search(seeds: np.ndarray, top_k: int) -> tuple[np.ndarray, np.ndarray]:
        terms = _fetch_terms(encoded, ids.at(positions[seeds]))
        return find_top_neighbours(
            encoded, get_doc_indices, terms, packer.left > 0, top_k, shard_bytes
        )

    packer = _SequencePacker(lengths, window)
    depth = _FIRST_DEPTH
    while packer.left.any():
        seeds = packer.next_seeds(depth)
        top_k = max(depth, _HITS_PER_SEARCH // len(seeds))
        placements, num_deferred = packer.pack(seeds, *search(seeds, top_k))
        if 2 * num_deferred > len(seeds):
            depth = 2 * top_k
        elif 8 * num_deferred < len(seeds):
            depth = max(depth // 2, _FIRST_DEPTH)
        if placements:
            member, seed, start, length, sequence, offset, score = map(
                np.array, zip(*placements)
            )
            columns = {
                "row": ids.at(positions[member]),
                "seed_row": ids.at(positions[seed]),
                "start": start,
                "length": length,
                "sequence_id": sequence % num_shards * _SEQUENCES_PER_SHARD + sequence,
                "offset": offset,
                "relevance": pa.array(score, mask=offset == 0),
            }
            yield pa.table(columns)
    broadcast_indices.destroy()


def _collect_in_shuffled_order(
    encoded: DataFrame, ids: _RowIdMapper
) -> tuple[np.ndarray, np.ndarray]:
    """Collect positions and token counts in the shuffled order that defines document indices."""
    ordered = encoded.orderBy("draw", "row").select(
        "row", F.col("doc_tokens").cast("int")
    )
    batches = ordered.toArrow().to_batches()
    positions = np.concatenate([ids.positions(batch) for batch in batches])
    return positions, np.concatenate(
        [arrays.column_to_numpy(batch, "doc_tokens") for batch in batches]
    )


def _invert_permutation(permutation: np.ndarray) -> np.ndarray:
    inverse = np.empty_like(permutation)
    inverse[permutation] = np.arange(len(permutation), dtype=permutation.dtype)
    return inverse


def _fetch_terms(encoded: DataFrame, rows: np.ndarray) -> pa.BinaryArray:
    """Return the terms of `rows` in the given order, fetching one partition at a time."""
    spark = encoded.sparkSession
    requested_rows = spark.createDataFrame(
        pa.table({"row": rows, "place": np.arange(len(rows))})
    )
    matched = encoded.join(F.broadcast(requested_rows), "row").select("place", "terms")
    terms = [b""] * len(rows)
    with staged(
        matched.coalesce(spark.sparkContext.defaultParallelism), "seeds"
    ) as staged_terms:
        for index, doc_terms in staged_terms.toLocalIterator(prefetchPartitions=True):
            terms[index] = doc_terms
    bounds = arrays.lengths_to_offsets(list(map(len, terms)))
    return arrays.pack_binary_column(np.frombuffer(b"".join(terms), np.uint8), bounds)


def _build_pieces(batch: pa.RecordBatch, token_dtype: np.dtype) -> pa.RecordBatch:
    tokens, bounds = arrays.unpack_binary_column(batch["tokens"], token_dtype)
    row_idx = arrays.offsets_to_segment_ids(
        arrays.lengths_to_offsets(batch["places"].value_lengths().to_numpy())
    )
    start, length, sequence_id, offset, seed_id, relevance = (
        batch["places"].flatten().flatten()
    )
    ids = tokens[
        arrays.concat_ranges(bounds[row_idx] + start.to_numpy(), length.to_numpy())
    ]
    columns = {
        "doc_id": batch["doc_id"].take(row_idx),
        "start": start,
        "length": length,
        "doc_tokens": np.diff(bounds)[row_idx],
        "sequence_id": sequence_id,
        "offset": offset,
        "seed_id": seed_id,
        "relevance": relevance,
        "token_ids": arrays.pack_binary_column(
            ids.astype("<u4"), arrays.lengths_to_offsets(length.to_numpy())
        ),
    }
    return pa.record_batch(columns)
