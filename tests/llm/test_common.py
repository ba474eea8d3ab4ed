"""Tests for the utilities shared by the LLM operators."""

import random
import re
from collections import Counter, defaultdict
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from flowgauge.llm import tables
from flowgauge.llm.common.arrays import rebatch_by_key
from flowgauge.llm.common.components import (
    EDGE_SCHEMA,
    connected_components,
    build_spanning_edges,
)
from flowgauge.llm.common.documents import select_documents
from flowgauge.llm.common.spans import remove_spans
from flowgauge.llm.common.tiles import assign_tiles
from flowgauge.llm.common.words import split_words
from flowgauge.llm.simhash import fingerprints
from flowgauge.sources.files import ScratchTables
from tests.llm.corpora import reference_components, words_of


@settings(deadline=None, database=None)
@given(st.lists(st.none() | st.text() | st.text("aB é\n.", max_size=80), max_size=6))
def test_tokens_and_hashes_match_regex_tokenizer(texts):
    words = split_words(pa.array(["cut off", *texts], pa.string())[1:])
    tokens = [
        words.folded[start:end].decode() for start, end in zip(words.starts, words.ends)
    ]
    tokens_by_text = [
        tokens[start:end] for start, end in zip(words.bounds, words.bounds[1:])
    ]
    assert tokens_by_text == list(map(words_of, texts))
    assert (
        len(set(zip(tokens, words.hashes())))
        == len(set(tokens))
        == len(set(words.hashes()))
    )


def test_words_that_differ_in_any_byte_have_different_hashes():
    texts = [
        "a" * prefix_len + "b" + "a" * suffix_len
        for prefix_len in range(40)
        for suffix_len in range(40)
    ]
    assert len(set(split_words(pa.array(texts)).hashes())) == len(texts)


@settings(deadline=None, database=None)
@given(st.lists(st.integers(0, 6)), st.integers(1, 5))
def test_rebatch_never_splits_a_key_across_batches(keys, batch_size):
    batches = pa.table({"key": pa.array(sorted(keys), pa.int64())}).to_batches(
        batch_size
    )
    keys_by_batch = [
        batch["key"].to_pylist() for batch in rebatch_by_key(batches, "key")
    ]
    assert sum(keys_by_batch, []) == sorted(keys)
    assert sum(len(set(batch_keys)) for batch_keys in keys_by_batch) == len(set(keys))


@pytest.mark.parametrize("settled_from", [300, 7])
def test_tiles_cover_required_pairs_once_with_bounded_size(spark, settled_from):
    df = spark.range(300).select(
        F.col("id").alias("member"), F.least(F.col("id") % 50, F.lit(2))
    )
    with ScratchTables() as scratch:
        is_settled = F.col("member") >= settled_from
        tiled_rows = assign_tiles(
            df.toDF("member", "key"), "key", scratch, 6, settled=is_settled
        ).collect()
    tiles = defaultdict(list)
    for row in sorted(tiled_rows, key=lambda row: row.member):
        tiles[row.tile].append(row)
    pairs = (pair for tile in tiles.values() for pair in combinations(tile, 2))
    pair_counts = Counter(
        (a.member, b.member) for a, b in pairs if a.side + b.side == 0
    )
    same_key_pairs = {
        (a, b)
        for a, b in combinations(range(300), 2)
        if min(a % 50, 2) == min(b % 50, 2)
    }
    assert (
        {pair for pair in same_key_pairs if pair[0] < settled_from}
        <= set(pair_counts)
        <= same_key_pairs
    )
    assert set(pair_counts.values()) == {1}
    assert max(map(len, tiles.values())) < 130


@pytest.mark.usefixtures("nothing_is_small")
def test_connected_components_on_chain_star_and_random_graphs(spark):
    rng = random.Random(1)
    chain = rng.sample(range(-40, 40), 80)
    edges = [*zip(chain, chain[1:]), *((9999, leaf) for leaf in range(1000, 4000))]
    edges += [tuple(rng.sample(range(100, 400), 2)) for _ in range(150)]
    with ScratchTables() as scratch:
        edges_with_self_loop = spark.createDataFrame([*edges, (7, 7)], EDGE_SCHEMA)
        actual = connected_components(edges_with_self_loop, scratch).collect()
    expected = reference_components({node for edge in edges for node in edge}, edges)
    assert sorted(actual) == sorted(expected.items())


@pytest.mark.parametrize("members", [[1, 2, 3, 9], [3, 1, 2, 9]])
def test_spanning_edges_are_independent_of_row_order(members):
    edges = build_spanning_edges(
        np.array(members), [(np.array([0, 1]), np.array([1, 2]))]
    )
    assert sorted(zip(*edges.to_pydict().values())) == [(2, 1), (3, 1)]


def test_removes_spans(spark):
    cases = [
        ("é1\nb\nc", [(4, 6)], "é1\nc"),
        ("a\nb\nc", [(4, 6)], "a\nb"),
        ("a\nb\n", [(0, 2)], "b\n"),
        ("abcdef", [(2, 4), (1, 5), (2, 3)], "af"),
        ("a", [(0, 2)], ""),
        ("a", [], "a"),
        (None, None, None),
    ]
    schema = "text string, spans array<struct<start: int, end: int>>, expected string"
    cleaned_text = remove_spans(F.col("text"), F.col("spans"))
    for expected, actual in (
        spark.createDataFrame(cases, schema).select("expected", cleaned_text).collect()
    ):
        assert actual == expected


@pytest.mark.usefixtures("nothing_is_small")
def test_select_documents_shuffles_text_once(spark, sample_dir, capsys):
    docs = tables.documents(spark, sample_dir)
    select_documents(docs, fingerprints(docs)).explain("formatted")
    assert len(re.findall(r"\(\d+\) Exchange", capsys.readouterr().out)) == 2
