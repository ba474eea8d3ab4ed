"""Tests for exact deduplication against an in-memory grouping by text."""

import hashlib
import random
from collections import Counter, defaultdict

import pytest

from flowgauge.llm import exact_dedup
from flowgauge.llm.common.documents import ascii_lower, select_keyed_text
from flowgauge.llm.exact_dedup import exact_duplicates
from tests.llm.corpora import EDGE_CASE_TEXTS, collect_by_id, make_corpus, fold

LONG_PREFIX = "the same long beginning " * 20
TEXTS = [
    *EDGE_CASE_TEXTS,
    *("Straße", "STRAßE", "STRASSE", "É", "é", "K", "K", "one", "one "),
    *(LONG_PREFIX + str(i % 70) for i in range(200)),
    *["Flood", "fLOOD"] * 300,
]


@pytest.mark.parametrize(("keep", "choose"), [("smallest", min), ("largest", max)])
def test_groups_duplicates_across_partition_boundaries(spark, keep, choose):
    rows = list(zip(random.Random(2).sample(range(-500, 500), len(TEXTS)), TEXTS))
    groups = defaultdict(list)
    for doc_id, text in rows:
        groups[fold(text)].append(doc_id)
    actual = collect_by_id(exact_duplicates(make_corpus(spark, rows), keep=keep))
    for doc_id, text in rows:
        group = groups[fold(text)]
        digest = hashlib.sha256(fold(text).encode()).hexdigest()
        assert actual[doc_id][1:5] == (
            choose(group),
            len(group),
            doc_id == choose(group),
            digest,
        )


def test_skewed_key_is_spread_across_range_partitions(spark):
    docs_df = select_keyed_text(make_corpus(spark, enumerate(["flood"] * 4000)))
    splitters = exact_dedup._sample_splitters(docs_df, ascii_lower)
    partitioned_df = exact_dedup._partition_by_range(
        exact_dedup._with_range_key(docs_df, ascii_lower), splitters
    )
    assert max(Counter(row.range for row in partitioned_df.collect()).values()) < 1800


def test_keeps_one_row_per_group_and_prefers_non_null_ids(spark):
    rows = [(1, "a"), (1, "a"), (None, "a"), (1, "b"), (None, "c")]
    actual_df = exact_duplicates(make_corpus(spark, rows)).select(
        "doc_id", "keep_id", "group_size", "kept"
    )
    expected_duplicates = [(1, 1, 3, True), (1, 1, 3, False), (None, 1, 3, False)]
    expected_unique = [(1, 1, 1, True), (None, None, 1, True)]
    assert Counter(actual_df.collect()) == Counter(
        expected_duplicates + expected_unique
    )


def test_handles_empty_input(spark):
    assert exact_duplicates(make_corpus(spark, [])).isEmpty()
