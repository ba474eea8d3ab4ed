"""The suffix automaton and the search for benchmark passages, against plain searches."""

import os
import random
from collections import Counter

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark import Broadcast, SparkContext

from flowgauge.llm import decontamination
from flowgauge.llm.automaton import build_automaton
from flowgauge.llm.decontamination import decontaminate, find_contamination
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    random_words,
    collect_by_id,
    make_corpus,
    apply_random_edits,
    words_of,
)

ITEM_SCHEMA = "item_id long, text string"
SYMBOLS = st.lists(st.integers(0, 2), max_size=25)


@settings(deadline=None, database=None, max_examples=300)
@given(st.lists(SYMBOLS, max_size=5), SYMBOLS, st.integers(1, 30))
def test_the_automaton_tracks_the_longest_match(sequences, stream, at_most):
    known = {
        tuple(s[a:b]) for s in sequences for b in range(len(s) + 1) for a in range(b)
    } | {()}
    expected = [
        max(
            end - start for start in range(end + 1) if tuple(stream[start:end]) in known
        )
        for end in range(1, len(stream) + 1)
    ]
    automaton = build_automaton(sequences)
    states, lengths = automaton.stream(np.array(stream, np.int32), at_most)
    assert lengths.tolist() == [min(length, at_most) for length in expected]
    assert all((automaton.longest[automaton.link[states]] < lengths) | (lengths == 0))


def brute_force_overlap(text, items, width):
    windows = {}
    for item_id, words in ((item_id, words_of(text)) for item_id, text in items):
        for at in range(max(len(words) - width + 1, 1) if words else 0):
            windows.setdefault(tuple(words[at : at + width]), set()).add(item_id)
    words, hit, found = words_of(text), set(), set()
    for length in set(map(len, windows)):
        for at in range(len(words) - length + 1):
            if owners := windows.get(tuple(words[at : at + length])):
                hit.update(range(at, at + length))
                found |= owners
    return len(words), len(hit), sorted(map(str, found - {None}))


@pytest.mark.parametrize(("width", "block_bytes"), [(10, 2**22), (4, 700)])
def test_hits_and_items(spark, width, block_bytes):
    chance = random.Random(8)
    originals = [
        random_words(chance, chance.randint(3, 25), vocabulary=9) for _ in range(30)
    ]
    items = [*enumerate(map(" ".join, originals + originals[:3] + [originals[0][1:3]]))]
    items += [(50, None), (51, "?!"), (52, "ONE"), (None, "straße İstanbul"), items[0]]
    texts = [
        ", ".join(
            apply_random_edits(chance, sum(chance.sample(originals, 3), []), 4, 12)
        ).upper()
        for _ in range(60)
    ]
    rows = list(enumerate(EDGE_CASE_TEXTS + texts))
    benchmark = spark.createDataFrame(items, ITEM_SCHEMA)
    settings = {"window_words": width, "block_bytes": block_bytes}
    found = find_contamination(
        make_corpus(spark, rows), benchmark, **settings
    ).collect()
    assert {row.doc_id: (row.n_words, row.n_hit, row.item_ids) for row in found} == {
        doc_id: brute_force_overlap(text, items, width) for doc_id, text in rows
    }


def test_automata_are_built_in_tasks_and_broadcast_one_at_a_time(spark, monkeypatch):
    own_process, calls = os.getpid(), []

    def build_elsewhere(sequences):
        if os.getpid() == own_process:
            raise RuntimeError("an automaton was built outside of a task")
        return build_automaton(sequences)

    def recorded(method):
        return lambda *arguments: calls.append(method.__name__) or method(*arguments)

    monkeypatch.setattr(decontamination, "build_automaton", build_elsewhere)
    monkeypatch.setattr(SparkContext, "broadcast", recorded(SparkContext.broadcast))
    monkeypatch.setattr(Broadcast, "destroy", recorded(Broadcast.destroy))
    rows = [(number, f"made up item {number}") for number in range(20)]
    benchmark = spark.createDataFrame(rows, ITEM_SCHEMA)
    found = collect_by_id(
        find_contamination(make_corpus(spark, rows), benchmark, block_bytes=150)
    )
    assert all(found[number].item_ids == [str(number)] for number in range(20))
    assert calls == ["broadcast", "destroy"] * 3


def test_spans_are_cut_and_mostly_leaked_documents_dropped(spark):
    benchmark = spark.createDataFrame([(1, "what is two plus two")], ITEM_SCHEMA)
    rows = [
        (1, "Ärger: What is two, plus two? a b c d e"),
        (2, "is two plus x"),
        (3, None),
        (None, "what is"),
        *[(4, "two plus")] * 2,
    ]
    docs = make_corpus(spark, rows)
    found = collect_by_id(find_contamination(docs, benchmark, window_words=3))
    assert [found[doc_id].longest_match for doc_id in (1, 2, 3, 4)] == [5, 3, 0, 0]
    for limit, changed in (0.5, [(1, "Ärger: ? a b c d e")]), (0, []):
        clean = decontaminate(docs, benchmark, window_words=3, max_coverage=limit)
        assert clean.columns == docs.columns
        assert Counter(row[:2] for row in clean.collect()) == Counter(
            changed + rows[2:]
        )


def test_no_documents_or_no_items(spark):
    nothing = spark.createDataFrame([], ITEM_SCHEMA)
    assert find_contamination(make_corpus(spark, []), nothing).isEmpty()
    assert find_contamination(make_corpus(spark, [(1, "a b")]), nothing).first()[
        :3
    ] == (1, 2, 0)
