"""Compute BM25 weights from corpus statistics and score shards with an inverted index."""

from collections.abc import Iterator, Sequence
from itertools import pairwise

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc

from flowgauge.llm.common import arrays

# Standard term saturation and length normalisation parameters (Robertson and Zaragoza, 2009).
K1, B = 1.2, 0.75

DOCUMENT_BATCH_SIZE = 128

_MAX_TOPICS = 32
_TERMS_PER_TOPIC = 512
_TOPIC_ITERATIONS = 8
_LISTS_SPLIT_BY_TOPIC = 8192
_MAX_DENSE_ROWS = 1024
_DOCUMENTS_PER_MATMUL = 512
_POSTING_BATCH_SIZE = 2**18
# Adding one posting takes about as long as this many multiplications in a matrix product.
_POSTING_COST = 160
# Loading a dense row takes about as long as multiplying it for this many documents.
_ROW_COST = 64


def compute_term_weights(
    term_freqs: np.ndarray,
    relative_lengths: np.ndarray,
    doc_freqs: np.ndarray,
    num_docs: int,
) -> np.ndarray:
    """Compute each term's BM25 score contribution from its term and document frequencies."""
    idf = np.log((num_docs + 1) / (np.minimum(doc_freqs, num_docs) + 0.5))
    return (
        idf * term_freqs * (K1 + 1) / (term_freqs + K1 * (1 - B + B * relative_lengths))
    )


def assign_topics(terms: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Cluster queries with similar vocabulary (e.g. the same language) and return their topic ids.

    Each iteration assigns a query to the topic whose members share the most terms with it beyond
    what is expected by chance. This favours large topics, so topics with the same vocabulary merge.
    """
    num_queries, (unique_terms, query_freqs) = len(offsets) - 1, arrays.count_unique(
        terms
    )
    top_terms = unique_terms[np.argsort(-query_freqs)[:_TERMS_PER_TOPIC]]
    columns = arrays.lookup_indices(top_terms, terms)
    positions = np.flatnonzero(columns >= 0)
    incidence = np.zeros((num_queries, len(top_terms)), np.float32)
    incidence[
        arrays.offsets_to_segment_ids(np.searchsorted(positions, offsets)),
        columns[positions],
    ] = 1
    topics = np.arange(num_queries) % _MAX_TOPICS
    term_rates = incidence.mean(axis=0)
    for _ in range(_TOPIC_ITERATIONS):
        membership = np.eye(_MAX_TOPICS, dtype=np.float32)[topics]
        residuals = incidence.T @ membership - np.outer(
            term_rates, membership.sum(axis=0)
        )
        topics = np.argmax(incidence @ residuals, axis=1)
    return topics


class _Topic:
    """A dense binary term-query matrix for the most frequent terms in a range of queries.

    `posting_lists` holds these queries' postings. `postings` is the number of postings that each
    term's dense row replaces.
    """

    def __init__(
        self, queries: slice, posting_lists: pa.Array, query_id_dtype: np.dtype
    ) -> None:
        self.queries = queries
        num_queries = queries.stop - queries.start
        counts = pc.binary_length(posting_lists).to_numpy() // query_id_dtype.itemsize
        frequent_terms = np.flatnonzero(counts * _POSTING_COST > num_queries)
        self._terms = frequent_terms[
            np.argsort(-counts[frequent_terms])[:_MAX_DENSE_ROWS]
        ]
        self.postings = np.zeros(len(counts), np.int64)
        self.postings[self._terms] = counts[self._terms]

        query_ids, offsets = arrays.unpack_binary_column(
            posting_lists.take(self._terms), query_id_dtype
        )
        self._rows = np.zeros((len(self._terms), num_queries), np.uint8)
        self._rows[
            arrays.offsets_to_segment_ids(offsets), query_ids - queries.start
        ] = 1

    def worthwhile(
        self, doc_freqs: np.ndarray, num_docs: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the terms that are cheaper to score densely given `doc_freqs`, and their rows."""
        sparse_cost = (
            doc_freqs[self._terms] * self.postings[self._terms] * _POSTING_COST
        )
        selected = np.flatnonzero(
            sparse_cost > (num_docs + _ROW_COST) * self._rows.shape[1]
        )
        return self._terms[selected], self._rows[selected]


class InvertedIndex:
    """An inverted index over queries, each given as a segment of distinct 32-bit terms.

    The index is built once and reused across shards. Queries can be split into topics at
    `topic_splits`. Each topic also stores its longest posting lists as dense rows, which are faster
    to sum, and a document uses the rows of every topic in which its terms are frequent. Sums of
    half-precision weights are exact and rounded only once, so a score is independent of the topics,
    the other queries and the other documents in the shard.
    """

    def __init__(
        self, terms: np.ndarray, offsets: np.ndarray, topic_splits: Sequence[int] = ()
    ) -> None:
        self._count = len(offsets) - 1
        self._asker_type = np.min_scalar_type(self._count)
        unique_terms, lengths = arrays.count_unique(terms)
        # The longest lists are read most often, so store them contiguously for CPU cache locality.
        order = np.argsort(-lengths)
        self._terms = pd.Index(unique_terms[order])
        list_ids = self._terms.get_indexer(terms)
        query_ids = np.sort(
            list_ids << 32 | arrays.offsets_to_segment_ids(offsets)
        ).astype(self._asker_type)
        full_lists = arrays.pack_binary_column(
            query_ids, arrays.lengths_to_offsets(lengths[order])
        )

        # Store the longest lists a second time, split into one sublist per topic.
        num_split = min(len(full_lists), _LISTS_SPLIT_BY_TOPIC)
        topic_offsets = [0, *topic_splits, self._count]
        counts = np.empty((num_split, len(topic_offsets) - 1), np.int64)
        for topic_counts, (start, end) in zip(
            counts.T, pairwise(offsets[topic_offsets])
        ):
            topic_counts[:] = np.bincount(list_ids[start:end], minlength=num_split)[
                :num_split
            ]
        sublists = arrays.pack_binary_column(
            query_ids, arrays.lengths_to_offsets(counts.ravel())
        )
        self._lists = pa.concat_arrays([full_lists, sublists])
        self._parts = len(full_lists) + np.arange(counts.size).reshape(counts.shape)
        self._topics = [
            _Topic(slice(*query_range), self._lists.take(sublist_ids), self._asker_type)
            for query_range, sublist_ids in zip(pairwise(topic_offsets), self._parts.T)
        ]
        self._lengths = np.diff(
            arrays.unpack_binary_column(self._lists, self._asker_type)[1]
        )

    def scores(
        self, terms: np.ndarray, weights: np.ndarray, offsets: np.ndarray
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield document indices and all query scores, in batches of up to `DOCUMENT_BATCH_SIZE`.

        Each document is a segment of distinct terms and their weights.
        """
        list_ids = self._terms.get_indexer(terms)
        matched = np.flatnonzero(list_ids >= 0)
        list_ids = list_ids[matched]
        weights = weights[matched].astype(np.float32)
        offsets = np.searchsorted(matched, offsets)
        is_exact = _is_exact_in_float32(weights, offsets)
        needs_float64 = arrays.reduce_segments(np.add, ~is_exact, offsets) > 0
        for doc_indices in self._by_topic(list_ids, offsets):
            sizes = np.diff(offsets)[doc_indices]
            positions = arrays.concat_ranges(offsets[doc_indices], sizes)
            scores = np.empty((len(doc_indices), self._count), np.float32)
            remaining = self._multiply(
                list_ids[positions],
                weights[positions],
                arrays.lengths_to_offsets(sizes),
                scores,
            )
            for doc_index, row, (query_ids, increments) in zip(
                doc_indices, scores, self._postings(*remaining)
            ):
                if needs_float64[doc_index]:
                    row += np.bincount(query_ids, increments, self._count)
                else:
                    np.add.at(row, query_ids, increments)
            for start in range(0, len(doc_indices), DOCUMENT_BATCH_SIZE):
                chunk = slice(start, start + DOCUMENT_BATCH_SIZE)
                yield doc_indices[chunk], scores[chunk]

    def _by_topic(
        self, list_ids: np.ndarray, offsets: np.ndarray
    ) -> Iterator[np.ndarray]:
        """Batch documents by the topic whose dense rows replace the most postings for them."""
        positions = np.flatnonzero(list_ids < len(self._parts))
        frequent_terms, offsets = list_ids[positions], np.searchsorted(
            positions, offsets
        )
        saved_postings = (topic.postings[frequent_terms] for topic in self._topics)
        best_topics = np.argmax(
            [
                arrays.reduce_segments(np.add, counts, offsets)
                for counts in saved_postings
            ],
            axis=0,
        )
        for topic_id in np.unique(best_topics).tolist():
            doc_indices = np.flatnonzero(best_topics == topic_id)
            yield from np.array_split(
                doc_indices, -(-len(doc_indices) // _DOCUMENTS_PER_MATMUL)
            )

    def _multiply(
        self,
        list_ids: np.ndarray,
        weights: np.ndarray,
        offsets: np.ndarray,
        scores: np.ndarray,
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Fill `scores` from dense rows and return the remaining list ids, weights and offsets."""
        frequent_idx = np.flatnonzero(list_ids < len(self._parts))
        num_docs = len(offsets) - 1
        doc_freqs = np.bincount(list_ids[frequent_idx], minlength=len(self._parts))
        selected = [topic.worthwhile(doc_freqs, num_docs) for topic in self._topics]
        terms = arrays.count_unique(
            np.concatenate([topic_terms for topic_terms, _ in selected])
        )[0]
        term_to_column = np.full(len(self._parts), -1)
        term_to_column[terms] = np.arange(len(terms))

        dense_idx = frequent_idx[term_to_column[list_ids[frequent_idx]] >= 0]
        dense_idx = dense_idx[
            _is_exact_in_float32(
                weights[dense_idx], np.searchsorted(dense_idx, offsets)
            )
        ]
        weight_matrix = np.zeros((num_docs, len(terms)), np.float32)
        columns = term_to_column[list_ids[dense_idx]]
        weight_matrix[arrays.offsets_to_segment_ids(offsets)[dense_idx], columns] = (
            weights[dense_idx]
        )
        sublist_ids = self._parts[terms]
        is_pending = self._lengths[sublist_ids] > 0
        for topic_id, (topic, (topic_terms, rows)) in enumerate(
            zip(self._topics, selected)
        ):
            topic_weights = weight_matrix.take(term_to_column[topic_terms], axis=1)
            np.matmul(
                topic_weights, rows.astype(np.float32), out=scores[:, topic.queries]
            )
            is_pending[term_to_column[topic_terms], topic_id] = False

        # A densely scored term still needs its sublists for topics that had no dense row for it.
        sublist_counts = is_pending.sum(axis=1)
        counts = np.ones(len(list_ids), np.int64)
        counts[dense_idx] = sublist_counts[columns]
        remaining_ids = list_ids.repeat(counts)
        starts = arrays.lengths_to_offsets(counts)
        pending_idx = arrays.concat_ranges(
            arrays.lengths_to_offsets(sublist_counts)[columns], counts[dense_idx]
        )
        remaining_ids[arrays.concat_ranges(starts[dense_idx], counts[dense_idx])] = (
            sublist_ids[is_pending][pending_idx]
        )
        return remaining_ids, weights.repeat(counts), starts[offsets]

    def _postings(
        self, list_ids: np.ndarray, weights: np.ndarray, offsets: np.ndarray
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield query ids and score increments per document, so the sums stay in the CPU cache."""
        lengths = self._lengths[list_ids]
        posting_counts = arrays.reduce_segments(np.add, lengths, offsets)
        for chunk in arrays.portions(posting_counts, _POSTING_BATCH_SIZE):
            chunk_offsets = offsets[chunk.start : chunk.stop + 1].tolist()
            buffer = self._lists.take(
                list_ids[chunk_offsets[0] : chunk_offsets[-1]]
            ).buffers()[2]
            query_ids = np.frombuffer(buffer, self._asker_type)
            for start, end in pairwise(chunk_offsets):
                increments = weights[start:end].repeat(lengths[start:end])
                yield query_ids[: len(increments)].astype(np.intp), increments
                query_ids = query_ids[len(increments) :]


def _is_exact_in_float32(weights: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Flag weights that are multiples of their segment total's float32 ULP, and so sum exactly."""
    totals = arrays.reduce_segments(np.add, weights.astype(np.float64), offsets)
    ulps = weights / np.spacing(totals.astype(np.float32)).repeat(np.diff(offsets))
    return ulps == np.floor(ulps)
