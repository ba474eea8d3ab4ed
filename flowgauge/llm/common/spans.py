"""Extract and remove document spans. A span's `start` and `end` are zero-based UTF-8 byte offsets."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from flowgauge.llm.common.arrays import (
    Batches,
    to_list_column,
    count_unique_per_segment,
    split_text_batches,
)
from flowgauge.llm.common.words import hash_shingles, split_words
from flowgauge.scale.joins import bloom_prefilter


def remove_spans(text: Column, spans: Column) -> Column:
    """Remove an array of spans from `text`. The spans may overlap, and the array may be null.

    A line's span includes its newline, so the last line's span ends one byte past the text.
    """

    @F.arrow_udf("string")
    def remove_spans_udf(texts: pa.Array, starts: pa.Array, ends: pa.Array) -> pa.Array:
        columns = texts.cast(pa.binary()), starts, ends
        cleaned_texts = map(
            _remove_byte_ranges,
            *(column.to_numpy(zero_copy_only=False) for column in columns)
        )
        return pa.array(cleaned_texts, pa.binary()).view(pa.string())

    text_to_clean = F.when(F.size(spans) > 0, text)
    return F.coalesce(
        remove_spans_udf(text_to_clean, spans["start"], spans["end"]), text
    )


def build_shingle_sets(
    corpus: DataFrame, member_spans: DataFrame, width: int
) -> DataFrame:
    """Return the distinct shingle hashes of each `member, doc, start, end` span as `member, tokens`."""

    def shingle_spans(batches: Batches) -> Iterator[pa.RecordBatch]:
        for batch in split_text_batches(batches):
            texts = batch["text"].cast(pa.binary()).to_pylist()
            members, starts, ends = batch["spans"].flatten().flatten()
            locations = np.column_stack(
                [batch["spans"].value_parent_indices(), starts, ends]
            )
            span_texts = [
                texts[row][start:end] for row, start, end in locations.tolist()
            ]
            words = split_words(pa.array(span_texts, pa.binary()))
            shingles = hash_shingles(
                words.hashes(), words.bounds[:-1], words.bounds[1:], width
            )
            tokens, _, offsets = count_unique_per_segment(*shingles)
            token_sets = to_list_column(tokens.view(np.int64), offsets)
            yield pa.record_batch({"member": members, "tokens": token_sets})

    spans = F.collect_list(F.struct("member", "start", "end")).alias("spans")
    candidate_docs = bloom_prefilter(corpus, member_spans, "doc")
    with_spans = candidate_docs.join(
        member_spans.groupBy("doc").agg(spans), "doc"
    ).select("text", "spans")
    return with_spans.mapInArrow(
        shingle_spans, "member long, tokens array<long>"
    ).dropDuplicates(["member"])


def _remove_byte_ranges(
    text: bytes | None, starts: np.ndarray, ends: np.ndarray
) -> bytes | None:
    if text is None:
        return None
    terminated, segments, cursor = text + b"\n", [], 0
    for start, end in sorted(zip(starts.tolist(), ends.tolist())):
        segments.append(terminated[cursor:start])
        cursor = max(cursor, end)
    return b"".join([*segments, terminated[cursor:]]).removesuffix(b"\n")
