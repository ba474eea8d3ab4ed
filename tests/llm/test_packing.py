"""Tests for tokenization, BM25 scoring and retrieval-based sequence packing."""

import math
import random
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark import TaskContext
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from flowgauge.llm import packing
from flowgauge.llm.packing import pack_by_retrieval, build_training_sequences
from flowgauge.llm.recipe import TOKENIZER_FILE
from flowgauge.llm.tokenizing import Encoder, read_tokenizer
from flowgauge.sources import files
from tests.llm.corpora import EDGE_CASE_TEXTS, random_words, make_corpus, words_of

FRAGMENTS = [
    *" \n\t.,'as1é—< \u0085 　\x1fの😀",
    "  ",
    "the",
    "'ll",
    "...",
    "<|endoftext|>",
]


@pytest.fixture(scope="module")
def definition():
    return read_tokenizer(TOKENIZER_FILE)


@pytest.fixture(scope="module")
def plain(definition):
    tokenizer = Tokenizer.from_str(definition)
    return lambda text: tokenizer.encode(text or "", add_special_tokens=False).ids


@pytest.fixture(scope="module")
def encoder(definition):
    return Encoder(definition)


@settings(deadline=None, database=None, max_examples=500)
@given(
    texts=st.lists(
        st.text() | st.lists(st.sampled_from(FRAGMENTS)).map("".join), max_size=8
    )
)
def test_per_word_encoding_matches_full_text_encoding(encoder, plain, texts):
    encoded_batches = encoder.encode(
        [pa.array(batch, pa.string()) for batch in (texts[:3], texts[3:])]
    )
    actual = [
        ids[a:b].tolist()
        for ids, offsets in encoded_batches
        for a, b in zip(offsets, offsets[1:])
    ]
    assert actual == list(map(plain, texts))


def test_common_characters_match_reference_tokenizer(encoder, plain):
    texts = [
        "a{0}b {0}{0} 1{0}. {0}'s  {0}\n".format(chr(code_point))
        for code_point in range(0x530)
    ]
    [(ids, offsets)] = encoder.encode([pa.array(texts)])
    assert [ids[a:b].tolist() for a, b in zip(offsets, offsets[1:])] == list(
        map(plain, texts)
    )


def test_packs_each_token_once_and_fills_sequences(spark, definition, plain):
    rng = random.Random(9)
    texts = [" ".join(random_words(rng, rng.randrange(150))) for _ in range(200)]
    rows = list(enumerate(EDGE_CASE_TEXTS + texts + ["a flood of copies"] * 400))
    docs_df = make_corpus(spark, rows)
    chunks_df = pack_by_retrieval(
        docs_df, definition, end_id=1, window=256, shard_bytes=50_000
    )
    tokens_by_doc = defaultdict(list)
    sequence_lengths = Counter()
    docs_by_shard = defaultdict(set)
    chunks = chunks_df.collect()
    for chunk in sorted(chunks, key=lambda chunk: chunk.start):
        assert chunk.start == len(
            tokens_by_doc[chunk.doc_id]
        ) and 4 * chunk.length == len(chunk.token_ids)
        tokens_by_doc[chunk.doc_id] += np.frombuffer(chunk.token_ids, "<u4").tolist()
    assert tokens_by_doc == {doc_id: [*plain(text), 1] for doc_id, text in rows}
    for chunk in sorted(chunks, key=lambda chunk: chunk.offset):
        assert chunk.offset == sequence_lengths[chunk.sequence_id]
        assert chunk.doc_tokens == len(tokens_by_doc[chunk.doc_id])
        sequence_lengths[chunk.sequence_id] += chunk.length
        docs_by_shard[chunk.sequence_id >> 32].add(chunk.doc_id)
    assert max(sequence_lengths.values()) == 256
    assert sum(length < 256 for length in sequence_lengths.values()) <= len(
        docs_by_shard
    )
    assert max(map(len, docs_by_shard.values())) < 150

    sequences = build_training_sequences(chunks_df, pad_id=7, window=256).collect()
    assert {row.sequence_id: sum(row.lengths) for row in sequences} == sequence_lengths
    for row in sequences:
        assert row.token_ids[4 * sum(row.lengths) :] == b"\7\0\0\0" * (
            256 - sum(row.lengths)
        )


def test_packs_each_seed_with_top_unused_bm25_neighbours(spark, definition):
    rng = random.Random(10)
    texts = [
        " ".join(random_words(rng, rng.randint(5, 30), 600) + ["the"])
        for _ in range(120)
    ]
    term_freqs = [Counter(words_of(text)) for text in texts]
    doc_freqs = Counter(word for counts in term_freqs for word in counts)
    avg_doc_length = np.mean([counts.total() for counts in term_freqs])

    def bm25_score(seed_id, doc_id):
        norm = 1.2 * (0.25 + 0.75 * term_freqs[doc_id].total() / avg_doc_length)
        return sum(
            math.log(1 + (120 - doc_freqs[word] + 0.5) / (doc_freqs[word] + 0.5))
            * tf
            * 2.2
            / (tf + norm)
            for word, tf in term_freqs[doc_id].items()
            if word in term_freqs[seed_id]
        )

    chunks_df = pack_by_retrieval(
        make_corpus(spark, enumerate(texts)), definition, end_id=1, window=200
    )
    unused_ids = set(range(120))
    for chunk in chunks_df.orderBy("sequence_id", "offset").collect():
        if chunk.offset:
            best_score = pytest.approx(
                max(bm25_score(chunk.seed_id, doc_id) for doc_id in unused_ids),
                rel=3e-3,
            )
            assert (
                chunk.relevance == best_score
                and bm25_score(chunk.seed_id, chunk.doc_id) == best_score
            )
        unused_ids.discard(chunk.doc_id)


@pytest.mark.parametrize("hits", [2**21, 2**10])
def test_selects_top_unused_neighbours_across_shards(
    spark, definition, monkeypatch, hits
):
    monkeypatch.setattr(packing, "_HITS_PER_SEARCH", hits, raising=False)
    monkeypatch.setattr(packing, "_FIRST_DEPTH", 2, raising=False)
    rng = random.Random(11)
    texts = [
        " ".join(random_words(rng, rng.randint(5, 30), 600) + ["the"])
        for _ in range(120)
    ]
    term_freqs = [Counter(words_of(text)) for text in texts]
    doc_freqs = Counter(word for counts in term_freqs for word in counts)
    avg_doc_length = np.mean([counts.total() for counts in term_freqs])

    def bm25_score(seed_id, doc_id):
        norm = 1.2 * (0.25 + 0.75 * term_freqs[doc_id].total() / avg_doc_length)
        shared_freqs = (
            (doc_freqs[word], tf)
            for word, tf in term_freqs[doc_id].items()
            if word in term_freqs[seed_id]
        )
        return sum(
            math.log(121 / (doc_freq + 0.5)) * tf * 2.2 / (tf + norm)
            for doc_freq, tf in shared_freqs
        )

    docs_df = make_corpus(spark, enumerate(texts))
    chunks = pack_by_retrieval(
        docs_df, definition, end_id=1, window=200, shard_bytes=3000
    ).collect()
    unused_ids, is_best = set(range(120)), []
    for chunk in sorted(
        chunks, key=lambda chunk: (chunk.sequence_id % 2**32, chunk.offset)
    ):
        if chunk.offset:
            best_score = pytest.approx(
                max(bm25_score(chunk.seed_id, doc_id) for doc_id in unused_ids),
                rel=3e-3,
            )
            is_best.append(
                chunk.relevance == best_score
                and bm25_score(chunk.seed_id, chunk.doc_id) == best_score
            )
        if chunk.start + chunk.length == chunk.doc_tokens:
            unused_ids.remove(chunk.doc_id)
    assert np.mean(is_best) == 1 and not unused_ids
    total_tokens = sum(chunk.length for chunk in chunks)
    assert len({chunk.sequence_id for chunk in chunks}) == math.ceil(total_tokens / 200)


def test_tokenizer_is_built_only_on_executors(spark, definition, plain, monkeypatch):
    def build_encoder_on_executor(definition):
        assert TaskContext.get()
        return Encoder(definition)

    monkeypatch.setattr(packing, "Encoder", build_encoder_on_executor)
    [chunk] = pack_by_retrieval(
        make_corpus(spark, [(1, "two words")]), definition, end_id=1
    ).collect()
    assert np.frombuffer(chunk.token_ids, "<u4").tolist() == [*plain("two words"), 1]


def test_row_ids_map_to_contiguous_positions_across_empty_partitions(spark):
    df = spark.range(0, 60, 1, 6).where("id between 13 and 24 or id > 55")
    df = df.select(F.monotonically_increasing_id().alias("row"))
    mapper, [batch] = (
        packing._RowIdMapper(df),
        df.toArrow().combine_chunks().to_batches(),
    )
    assert mapper.positions(batch).tolist() == list(range(16))
    assert mapper.at(mapper.positions(batch)).tolist() == batch["row"].to_pylist()


def test_staged_index_is_deleted_before_tokens_are_chunked(
    spark, definition, monkeypatch, tmp_path
):
    monkeypatch.setattr(files, "_shared_folder", lambda _: str(tmp_path))
    docs_df = make_corpus(spark, [(1, "one text"), (2, "another text"), (3, None)])
    chunks_df = pack_by_retrieval(docs_df, definition, end_id=1)
    rows_per_file = [
        pq.ParquetFile(path).read().to_pylist() for path in tmp_path.rglob("*.parquet")
    ]
    populated_columns = {
        name
        for rows in rows_per_file
        for row in rows
        for name in row
        if row[name] is not None
    }
    assert "tokens" in populated_columns and not populated_columns & {
        "terms",
        "weights",
    }
    assert sorted(chunk.doc_id for chunk in chunks_df.collect()) == [1, 2, 3]


@pytest.mark.parametrize("count", [0, 20])
def test_both_staged_tables_come_from_one_evaluation(spark, count):
    df = spark.range(0, count, 1, 3).withColumn("key", F.uuid())
    with files.partly_staged(df, "parts", ["key"], ["id", "key"]) as (
        retained_df,
        temporary_df,
    ):
        keys = dict(temporary_df.collect())
    assert sorted(keys) == list(range(count))
    assert sorted(retained_df.collect()) == sorted((key,) for key in keys.values())


def test_handles_duplicate_rows_null_ids_and_empty_input(spark, definition):
    docs_df = make_corpus(spark, [(1, ""), (1, ""), (None, None)])
    actual = pack_by_retrieval(docs_df, definition, end_id=1).collect()
    assert Counter(row[:4] for row in actual) == {(1, 0, 1, 1): 2, (None, 0, 1, 1): 1}
    assert sorted(row.offset for row in actual) == [0, 1, 2]
    assert pack_by_retrieval(make_corpus(spark, []), definition, end_id=1).isEmpty()
