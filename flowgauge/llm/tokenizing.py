"""Batch tokenization using a `tokenizers` file, encoding each distinct word only once."""

import json
import os
import re
import string
from collections.abc import Iterator, Sequence
from pathlib import Path

import numpy as np
import pyarrow as pa
import tiktoken
from tokenizers import Tokenizer

from flowgauge.llm.common import arrays

# UTF-8 lead bytes of the non-ASCII whitespace characters.
_UNICODE_SPACE_LEAD_BYTES = b"\xc2\xe1\xe2\xe3"
_IS_LETTER = np.isin(np.arange(256), list(string.ascii_letters.encode()))
_PIECES_PER_CALL = 2**14
_PIECES_PER_STRING = 2**7
# The byte-level BPE pre-tokenizer regex, and the bytes that map to themselves in its vocabulary.
_SPLIT_PATTERN = (
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
)
_PRINTABLE_BYTES = frozenset([*range(33, 127), *range(161, 173), *range(174, 256)])
# Matches short Latin, Greek or Cyrillic text, which splits the same in every Unicode version.
_PLAIN_TEXT_PATTERN = re.compile(r"[\x00-ԯ]{1,8192}")


def read_tokenizer(name: str, folder: str | None = None) -> str:
    """Read a tokenizer's JSON; `folder` defaults to the TOKENIZER_DIR environment variable."""
    return Path(folder or os.environ["TOKENIZER_DIR"], name).read_text(encoding="utf-8")


def get_token_id_dtype(tokenizer_json: str) -> np.dtype:
    """Return the `id_type` of an `Encoder` without the memory cost of building one."""
    return np.min_scalar_type(
        max(_get_vocabulary(_parse_tokenizer_config(tokenizer_json)))
    )


class Encoder:
    """Produces the ids of `Tokenizer.encode(text, add_special_tokens=False)` several times faster.

    A byte-level BPE never merges across the space before a word, or between a letter and a
    following period or comma. Texts are split at these boundaries, and each distinct piece is
    encoded once. As in the tokenizer itself, a literal special token in a text is encoded as such.
    """

    def __init__(self, tokenizer_json: str) -> None:
        config = _parse_tokenizer_config(tokenizer_json)
        # Spark already runs one task per core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()

        added_tokens = _get_added_tokens(config)
        vocab = _get_vocabulary(config)
        self._token_bytes = np.zeros(max(vocab) + 1, np.int64)
        self._token_bytes[list(vocab)] = [len(token) for token in vocab.values()]
        self._starts_word = np.arange(256) > ord(" ")
        self._starts_word[
            [*_UNICODE_SPACE_LEAD_BYTES, *(token[0] for token in added_tokens.values())]
        ] = False
        self._added = [token.decode() for token in added_tokens.values()]
        self._by_rank = _build_tiktoken_encoding(config["model"])
        self.id_type = np.min_scalar_type(max(vocab))

    def encode(
        self, columns: Sequence[pa.Array]
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield token ids and per-text offsets for each column of non-null, valid UTF-8 texts.

        Pieces are deduplicated across columns, so passing more columns per call saves work.
        """
        pieces, text_offsets = zip(*map(self._cut, columns))
        chunks = pa.chunked_array(pieces).unify_dictionaries().chunks
        distinct_pieces = chunks[0].dictionary
        starts = range(0, len(distinct_pieces) + 1, _PIECES_PER_CALL)
        encoded = [
            self._encode_pieces(distinct_pieces.slice(start, _PIECES_PER_CALL))
            for start in starts
        ]
        ids_by_piece = pa.concat_arrays(encoded)
        for chunk, offsets in zip(chunks, text_offsets):
            ids, piece_offsets = arrays.unpack_binary_column(
                ids_by_piece.take(chunk.indices), self.id_type
            )
            yield ids, piece_offsets[offsets]

    def _cut(self, texts: pa.Array) -> tuple[pa.DictionaryArray, np.ndarray]:
        data, text_offsets = arrays.unpack_binary_column(texts, np.uint8)
        is_boundary = self._word_starts(data)
        punctuation_positions = np.flatnonzero((data == ord(".")) | (data == ord(",")))
        is_boundary[punctuation_positions] = _IS_LETTER[data[punctuation_positions - 1]]
        is_boundary[text_offsets] = True
        piece_offsets = np.flatnonzero(is_boundary)
        pieces = arrays.pack_binary_column(data, piece_offsets).dictionary_encode()
        return pieces, np.searchsorted(piece_offsets, text_offsets)

    def _word_starts(self, data: np.ndarray) -> np.ndarray:
        """Return a mask of length `len(data) + 1` marking each space that precedes a word."""
        is_start = np.zeros(len(data) + 1, bool)
        spaces = np.flatnonzero(data[:-1] == ord(" "))
        is_start[spaces] = self._starts_word[data[spaces + 1]]
        return is_start

    def _encode_pieces(self, pieces: pa.BinaryArray) -> pa.BinaryArray:
        """Encode pieces as concatenated strings, then split the ids per piece by byte offset."""
        data, piece_offsets = arrays.unpack_binary_column(pieces, np.uint8)
        can_concat = self._word_starts(data)[piece_offsets]
        can_concat[:-1] &= np.diff(piece_offsets) > 1
        can_concat[::_PIECES_PER_STRING] = False
        strings = (
            arrays.pack_binary_column(data, piece_offsets[~can_concat])
            .cast(pa.string())
            .to_pylist()
        )
        ids = np.concatenate([[], *map(self._encode_string, strings)]).astype(
            self.id_type
        )
        token_offsets = arrays.lengths_to_offsets(self._token_bytes[ids])
        return arrays.pack_binary_column(
            ids, np.searchsorted(token_offsets, piece_offsets)
        )

    def _encode_string(self, text: str) -> Sequence[int]:
        if (
            self._by_rank
            and _PLAIN_TEXT_PATTERN.fullmatch(text)
            and not any(map(text.count, self._added))
        ):
            return self._by_rank.encode_to_numpy(text)
        return self._tokenizer.encode_batch_fast([text], add_special_tokens=False)[
            0
        ].ids


def _parse_tokenizer_config(tokenizer_json: str) -> dict:
    config = json.loads(tokenizer_json)
    pre_tokenizer = config["pre_tokenizer"] or {}
    if (
        config["normalizer"]
        or pre_tokenizer.get("type") != "ByteLevel"
        or pre_tokenizer["add_prefix_space"]
        or not pre_tokenizer.get("use_regex", True)
    ):
        raise ValueError("the tokenizer must be a plain byte-level BPE")
    return config


def _get_added_tokens(config: dict) -> dict[int, bytes]:
    return {token["id"]: token["content"].encode() for token in config["added_tokens"]}


def _get_vocabulary(config: dict) -> dict[int, str | bytes]:
    base_vocab = {
        token_id: token for token, token_id in config["model"]["vocab"].items()
    }
    return base_vocab | _get_added_tokens(config)


def _build_tiktoken_encoding(model: dict) -> tiktoken.Encoding | None:
    """Build the same BPE in the faster `tiktoken`, or return None if ids cannot be merge ranks."""
    non_printable_bytes = [byte for byte in range(256) if byte not in _PRINTABLE_BYTES]
    codepoint_to_byte = {byte: byte for byte in _PRINTABLE_BYTES} | dict(
        enumerate(non_printable_bytes, 256)
    )
    merged_tokens = ["".join(pair).replace(" ", "") for pair in model["merges"]]
    tokens = [*map(chr, codepoint_to_byte), *merged_tokens]
    ids = [model["vocab"].get(token, -1) for token in tokens]
    if min(ids) < 0 or (np.diff(ids[256:]) <= 0).any():
        return None
    ranks = dict(
        zip(
            (token.translate(codepoint_to_byte).encode("latin-1") for token in tokens),
            ids,
        )
    )
    return tiktoken.Encoding(
        "ranked", pat_str=_SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )
