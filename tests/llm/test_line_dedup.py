"""Tests for the line-level set-similarity join against a brute-force pairwise comparison."""

import random
from collections import Counter
from fractions import Fraction

import pytest

from flowgauge.llm import line_dedup
from flowgauge.llm.line_dedup import deduplicate_lines
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    random_words,
    make_corpus,
    apply_random_edits,
    words_of,
)


def brute_force_line_dedup(rows, threshold):
    def is_similar(left, right):
        overlap = len(left & right)
        return (
            overlap and Fraction(overlap, len(left) + len(right) - overlap) >= threshold
        )

    lines_by_doc = {doc_id: (text or "").split("\n") for doc_id, text in sorted(rows)}
    word_sets = {
        frozenset(words_of(line)) for lines in lines_by_doc.values() for line in lines
    }
    neighbours = {
        word_set: {other for other in word_sets if is_similar(word_set, other)}
        for word_set in word_sets
    }
    seen, expected = set(), {}
    for doc_id, lines in lines_by_doc.items():
        kept_lines, link_count = [], 0
        for line in lines:
            word_set = frozenset(words_of(line))
            kept_lines += [] if neighbours[word_set] & seen else [line]
            link_count += len(neighbours[word_set] - {word_set})
            seen.add(word_set)
        expected[doc_id] = (
            "\n".join(kept_lines),
            len(lines) - len(kept_lines),
            link_count,
        )
    return expected


@pytest.mark.parametrize("threshold", ["0.8", "0.55"])
def test_removed_lines_and_link_counts_match_brute_force(spark, monkeypatch, threshold):
    monkeypatch.setattr(line_dedup, "_BLOCK_POSTINGS", 32)
    monkeypatch.setattr(line_dedup, "_LARGE_FAMILY", 32)
    rng = random.Random(5)
    lines = [random_words(rng, rng.randint(1, 12), vocabulary=18) for _ in range(300)]
    for length, num_copies in (5, 20), (20, 400), (72, 30), (150, 30), (700, 10):
        words = random_words(rng, length)
        lines += [
            apply_random_edits(rng, words, rng.randint(0, length // 3))
            for _ in range(num_copies)
        ]
    chain = random_words(rng, 220)
    lines += [chain[start : start + 20] for start in range(200)]
    rng.shuffle(lines)
    texts = [
        "\n".join(map(" ".join, lines[start : start + 4]))
        for start in range(0, len(lines), 4)
    ]
    texts += [*EDGE_CASE_TEXTS, EDGE_CASE_TEXTS[-1] + " more"]
    rows = list(zip(rng.sample(range(-99, 999), 999), texts))
    actual_df = deduplicate_lines(
        make_corpus(spark, rows), threshold=float(threshold), rarity_bits=10
    )
    assert {row[0]: row[1:4] for row in actual_df.collect()} == brute_force_line_dedup(
        rows, Fraction(threshold)
    )


def test_handles_ties_duplicate_rows_and_null_ids(spark):
    rows = [
        (1, "a b c d\n\nx y\nY, X!"),
        (1, "a b c d\n\nx y\nY, X!"),
        (2, "a b c d e\n\nb c d"),
        (None, "a b c d e f\nown"),
    ]
    actual = deduplicate_lines(make_corpus(spark, rows)).collect()
    assert Counter(row[:4] for row in actual) == {
        (1, "a b c d\n\nx y", 1, 1): 2,
        (2, "\nb c d", 1, 2): 1,
        (None, "own", 1, 1): 1,
    }
    matches = next(row.matches for row in actual if row.doc_id == 1)
    assert matches == [(0, 1, 0, 1, False), (2, 1, 2, 0, False), (3, 1, 2, 0, True)]


def test_handles_empty_input(spark):
    assert deduplicate_lines(make_corpus(spark, [])).isEmpty()
