"""Tokenise a batch of texts into words without allocating a Python object per word."""

import string
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from flowgauge.llm.common.arrays import (
    GOLDEN,
    lengths_to_offsets,
    mix64,
    concat_ranges,
    unpack_binary_column,
)

WHITESPACE = string.whitespace.encode()
# All ASCII characters except letters and digits. Non-ASCII characters are always part of a word.
NON_ALPHANUMERIC = bytes(code for code in range(128) if not chr(code).isalnum())

_SPACE = ord(" ")
_LOW_BYTE_MASKS = np.array([256**count - 1 for count in range(9)], np.uint64)
_LONG_WORD_BYTES = 32


class Words(NamedTuple):
    """A tokenised batch of texts, with A-Z lowercased. Positions are UTF-8 byte offsets.

    `raw` holds the concatenated texts, each followed by a newline, and `text_bounds` holds their
    offsets. `folded` is `raw` lowercased, with every separator replaced by a space. Word i is
    `folded[starts[i]:ends[i]]`, and text t contains the words `bounds[t]:bounds[t + 1]`.
    """

    raw: np.ndarray
    text_bounds: np.ndarray
    folded: bytes
    starts: np.ndarray
    ends: np.ndarray
    bounds: np.ndarray

    def hashes(self) -> np.ndarray:
        """Return an unsigned 64-bit hash of each word."""
        lengths = self.ends - self.starts
        hashes = mix64(self.leading_bytes(self.starts, lengths) + GOLDEN)
        long_words = np.flatnonzero(lengths > 8)
        for offset in range(8, _LONG_WORD_BYTES, 8):
            next_bytes = self.leading_bytes(
                self.starts[long_words] + offset, lengths[long_words] - offset
            )
            hashes[long_words] = mix64(hashes[long_words] ^ next_bytes)
            long_words = long_words[lengths[long_words] > offset + 8]
        for word in long_words:
            hashes[word] = xxhash.xxh64_intdigest(
                self.folded[self.starts[word] : self.ends[word]]
            )
        return hashes

    def leading_bytes(self, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """Read up to eight bytes at each start offset in `folded` as a little-endian uint64."""
        sliding_view = np.ndarray(
            len(self.folded), "<u8", self.folded + bytes(8), strides=1
        )
        return sliding_view[starts] & _LOW_BYTE_MASKS[np.minimum(lengths, 8)]

    def line_bounds(self) -> np.ndarray:
        """Return the offsets of all lines in `raw`. Each line includes its trailing newline."""
        return np.concatenate([[0], np.flatnonzero(self.raw == ord("\n")) + 1])

    def before(self, positions: np.ndarray) -> np.ndarray:
        """Count the words that start before each position."""
        return np.searchsorted(self.starts, positions)

    def text_at(self, positions: np.ndarray) -> np.ndarray:
        """Return the index of the text that contains each position."""
        return np.searchsorted(self.text_bounds, positions, "right") - 1


def split_words(texts: pa.Array, separators: bytes = NON_ALPHANUMERIC) -> Words:
    """Split texts on ASCII `separators`, which must include whitespace. Null texts have no words."""
    terminated = pc.binary_join_element_wise(
        texts.cast(pa.binary()).fill_null(b""), b"", b"\n"
    )
    raw, text_offsets = unpack_binary_column(terminated, np.uint8)
    folded = raw.tobytes().translate(
        bytes.maketrans(separators, b" " * len(separators)).lower()
    )
    is_word_byte = np.frombuffer(folded, np.uint8) != _SPACE
    boundaries = np.flatnonzero(np.diff(is_word_byte, prepend=False))
    starts = boundaries[0::2].copy()
    ends = boundaries[1::2].copy()
    return Words(
        raw, text_offsets, folded, starts, ends, np.searchsorted(starts, text_offsets)
    )


def hash_windows(hashes: np.ndarray, width: int) -> np.ndarray:
    """Hash every sliding window of `width` consecutive words."""
    num_windows = max(len(hashes) - width + 1, 0)
    combined = hashes[:num_windows].copy()
    for offset in range(1, width):
        combined *= GOLDEN
        combined += hashes[offset : offset + num_windows]
    return mix64(combined)


def hash_shingles(
    hashes: np.ndarray, starts: np.ndarray, ends: np.ndarray, width: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the `width`-word shingle hashes within each word range, and their segment offsets."""
    counts = np.maximum(ends - starts - width + 1, 0)
    return hash_windows(hashes, width)[
        concat_ranges(starts, counts)
    ], lengths_to_offsets(counts)
