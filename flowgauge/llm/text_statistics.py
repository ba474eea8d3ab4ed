"""Language-agnostic document statistics, transformed to be roughly normally distributed."""

import string
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from flowgauge.llm.common import arrays
from flowgauge.llm.common.arrays import Batches, reduce_segments
from flowgauge.llm.common.documents import DOC_TYPE, select_keyed_text
from flowgauge.llm.common.words import Words, hash_shingles, split_words

# Magnitudes are log-transformed; ratios use the arcsine square root transform.
MAGNITUDE_STATISTICS = "words", "word_bytes", "line_words"
RATIO_STATISTICS = (
    "capitals",
    "digits",
    "pauses",
    "symbols",
    "short_words",
    "distinct_words",
    "commonest_word",
    "repeated_phrases",
    "repeated_lines",
)
STATISTICS = MAGNITUDE_STATISTICS + RATIO_STATISTICS

_PAUSE_PUNCTUATION = ".,"
_CHARACTER_CLASSES = {
    "capitals": string.ascii_uppercase,
    "digits": string.digits,
    "pauses": _PAUSE_PUNCTUATION,
    "symbols": "".join(
        char for char in string.punctuation if char not in _PAUSE_PUNCTUATION
    ),
}
_BYTE_TO_CLASS = bytes(
    next(
        (
            class_id
            for class_id, chars in enumerate(_CHARACTER_CLASSES.values(), 1)
            if chr(code) in chars
        ),
        0,
    )
    for code in range(256)
)
_SHORT_WORD_BYTES = 3
_PHRASE_WORDS = 3


def text_statistics(docs: DataFrame) -> DataFrame:
    """Return `doc` and a finite value for each of `STATISTICS` per row; empty texts get zeros."""

    def process_batches(batches: Batches) -> Iterator[pa.RecordBatch]:
        for batch in arrays.split_text_batches(batches):
            yield pa.record_batch(
                {"doc": batch["doc"], **_compute_statistics(split_words(batch["text"]))}
            )

    schema = ", ".join([f"doc {DOC_TYPE}", *(f"{name} double" for name in STATISTICS)])
    return select_keyed_text(docs).mapInArrow(process_batches, schema)


def _compute_statistics(words: Words) -> dict[str, np.ndarray]:
    hashes = words.hashes()
    word_lengths = words.ends - words.starts
    word_counts = np.diff(words.bounds)
    text_lengths = np.diff(words.text_bounds) - 1

    char_classes = np.frombuffer(
        words.raw.tobytes().translate(_BYTE_TO_CLASS), np.uint8
    )
    ratios = {}
    for class_id, name in enumerate(_CHARACTER_CLASSES, 1):
        cumulative_counts = np.searchsorted(
            np.flatnonzero(char_classes == class_id), words.text_bounds
        )
        ratios[name] = _safe_ratio(np.diff(cumulative_counts), text_lengths)
    short_word_counts = reduce_segments(
        np.add, word_lengths <= _SHORT_WORD_BYTES, words.bounds
    )
    ratios["short_words"] = _safe_ratio(short_word_counts, word_counts)
    _, frequencies, distinct_offsets = arrays.count_unique_per_segment(
        hashes, words.bounds
    )
    ratios["distinct_words"] = _safe_ratio(np.diff(distinct_offsets), word_counts)
    ratios["commonest_word"] = _safe_ratio(
        reduce_segments(np.maximum, frequencies - 1, distinct_offsets), word_counts
    )
    shingles = hash_shingles(hashes, words.bounds[:-1], words.bounds[1:], _PHRASE_WORDS)
    ratios["repeated_phrases"] = _duplicate_ratio(*shingles)

    line_offsets = np.unique(words.before(words.line_bounds()))
    text_line_offsets = np.searchsorted(line_offsets, words.bounds)
    ratios["repeated_lines"] = _duplicate_ratio(
        reduce_segments(np.add, hashes, line_offsets), text_line_offsets
    )

    magnitudes = {
        "words": word_counts,
        "word_bytes": _safe_ratio(
            reduce_segments(np.add, word_lengths, words.bounds), word_counts
        ),
        "line_words": _safe_ratio(word_counts, np.diff(text_line_offsets)),
    }
    return {name: np.log1p(magnitudes[name]) for name in MAGNITUDE_STATISTICS} | {
        name: np.arcsin(np.sqrt(ratios[name])) for name in RATIO_STATISTICS
    }


def _duplicate_ratio(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    counts = np.diff(offsets)
    return _safe_ratio(
        counts - np.diff(arrays.count_unique_per_segment(values, offsets)[2]), counts
    )


def _safe_ratio(numerator: np.ndarray, denominator: np.ndarray) -> np.ndarray:
    return numerator / np.maximum(denominator, 1)
