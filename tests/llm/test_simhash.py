"""Tests for SimHash clustering against a brute-force pairwise comparison."""

import random
import re
from collections import Counter
from itertools import combinations

import pytest
import xxhash

from flowgauge.llm import simhash
from flowgauge.llm.simhash import find_hamming_edges, near_duplicates
from flowgauge.sources.files import ScratchTables
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    random_words,
    collect_by_id,
    reference_components,
    make_corpus,
    apply_random_edits,
    fold,
)


def compute_reference_simhash(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", fold(text))
    shingles = (
        [words[start : start + 3] for start in range(max(len(words) - 2, 1))]
        if words
        else []
    )
    hashes = [
        xxhash.xxh64_intdigest(" ".join(shingle).encode(), 42) for shingle in shingles
    ]
    return sum(
        (2 * sum(h >> bit & 1 for h in hashes) > len(hashes)) << bit
        for bit in range(64)
    )


def test_fingerprints_and_clusters_match_reference(spark):
    rng = random.Random(3)
    originals = [random_words(rng, length) for length in (4, 5, 40, 300, 600)]
    texts = [
        " ".join(apply_random_edits(rng, words, n % 9))
        for words in originals
        for n in range(40)
    ]
    rows = list(zip(rng.sample(range(999), 999), EDGE_CASE_TEXTS + texts))
    fingerprints = {doc_id: compute_reference_simhash(text) for doc_id, text in rows}
    edges = [
        (a, b)
        for a, b in combinations(fingerprints, 2)
        if (fingerprints[a] ^ fingerprints[b]).bit_count() <= 3
    ]
    component_ids = reference_components(fingerprints, edges)
    component_sizes = Counter(component_ids.values())
    actual = collect_by_id(near_duplicates(make_corpus(spark, rows)))
    assert {doc_id: row[1:5] for doc_id, row in actual.items()} == {
        doc_id: (
            f"{fingerprints[doc_id]:016x}",
            root_id,
            component_sizes[root_id],
            root_id == doc_id,
        )
        for doc_id, root_id in component_ids.items()
    }


@pytest.mark.parametrize("distance", [1, 3, 6])
def test_index_finds_neighbours_for_all_differing_byte_positions(
    spark, monkeypatch, distance
):
    monkeypatch.setattr(simhash, "_BLOCK_FINGERPRINTS", 16)
    rng, fingerprints = random.Random(4), set()
    for positions in [
        *combinations(range(8), distance),
        *combinations(range(8), distance + 1),
    ]:
        base = rng.getrandbits(63)
        fingerprints |= {
            base,
            base
            ^ sum(1 << 8 * byte_index + rng.randrange(7) for byte_index in positions),
        }
    fingerprints |= {
        sum(1 << bit for bit in rng.sample(range(40), 3 + distance)) for _ in range(900)
    }
    with ScratchTables() as scratch:
        fingerprints_df = spark.createDataFrame(zip(fingerprints), "member long")
        actual_edges = find_hamming_edges(fingerprints_df, distance, scratch).collect()
    expected_edges = [
        (a, b)
        for a, b in combinations(fingerprints, 2)
        if (a ^ b).bit_count() <= distance
    ]
    assert reference_components(fingerprints, actual_edges) == reference_components(
        fingerprints, expected_edges
    )


def test_handles_duplicate_rows_null_ids_and_empty_input(spark):
    rows = [(5, "a b"), (5, "a b"), (None, "A  b"), (5, "other words")]
    actual_df = near_duplicates(make_corpus(spark, rows)).select(
        "doc_id", "component_id", "kept"
    )
    assert Counter(actual_df.collect()) == {(5, 5, True): 3, (None, 5, False): 1}
    assert near_duplicates(make_corpus(spark, [])).isEmpty()
