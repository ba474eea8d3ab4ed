"""Tests for paragraph clustering against brute force, and for passage deduplication within lines."""

import random
from collections import Counter
from itertools import combinations

import pytest

from flowgauge.llm import passage_dedup
from flowgauge.llm.common import jaccard
from flowgauge.llm.passage_dedup import Banding, deduplicate_passages, tune_bands
from flowgauge.sources.files import ScratchTables
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    random_words,
    collect_by_id,
    reference_components,
    make_corpus,
    apply_random_edits,
)


def test_tune_bands_picks_most_selective_banding_that_meets_recall():
    assert tune_bands(0.8, 0.999, 64) == Banding(bands=14, rows=4)
    assert Banding(13, 4).recall(0.8) < 0.999 and Banding(12, 5).recall(0.8) < 0.999
    with pytest.raises(ValueError):
        tune_bands(0.1, 0.999, 8)


def test_paragraph_clusters_match_exact_jaccard_clusters(spark, monkeypatch):
    monkeypatch.setattr(jaccard, "_BLOCK_SETS", 8)
    rng, paragraphs = random.Random(6), []
    for length, num_copies in (70, 8), (100, 150), (400, 20):
        words = random_words(rng, length)
        edit_counts = (rng.randint(0, length // 15) for _ in range(num_copies))
        paragraphs += [apply_random_edits(rng, words, count) for count in edit_counts]
    for _ in range(15):
        paragraphs.append(apply_random_edits(rng, paragraphs[-1], 8))
    rng.shuffle(paragraphs)
    shingles = [
        set(zip(*(words[shift:] for shift in range(5)))) for words in paragraphs
    ]
    pairs = combinations(range(len(shingles)), 2)
    edges = [
        (a, b)
        for a, b in pairs
        if 5 * len(shingles[a] & shingles[b]) >= 4 * len(shingles[a] | shingles[b])
    ]

    texts = [" ".join(words) for words in paragraphs]
    actual = collect_by_id(deduplicate_passages(make_corpus(spark, enumerate(texts))))
    for doc_id, root_id in reference_components(range(len(shingles)), edges).items():
        paragraph_repeats = [
            repeat
            for repeat in actual[doc_id].repeats
            if repeat.end > len(texts[doc_id])
        ]
        assert (
            paragraph_repeats[0].keep_id if paragraph_repeats else doc_id
        ) == root_id
        assert root_id == doc_id or actual[doc_id].text == ""


def test_removes_duplicate_passages_and_preserves_other_text(spark):
    rng = random.Random(7)

    def wrap_in_random_text(words, separator=" "):
        return " ".join(
            [*random_words(rng, 90), separator.join(words), *random_words(rng, 70)]
        )

    passages = [random_words(rng, 50 + i) for i in range(20)]
    snippet = random_words(rng, 30)
    originals = [
        *EDGE_CASE_TEXTS,
        wrap_in_random_text(snippet),
        wrap_in_random_text(snippet),
        *map(wrap_in_random_text, passages),
    ]
    duplicates = [
        wrap_in_random_text(words, rng.choice([" ", ", ", "\n"])).upper()
        for words in passages
    ]
    rows = [
        *enumerate(originals),
        *enumerate(duplicates, 100),
        (20, originals[20]),
        (None, duplicates[0]),
    ]
    result = deduplicate_passages(make_corpus(spark, rows)).collect()
    assert Counter(row.doc_id for row in result) == Counter(
        doc_id for doc_id, _ in rows
    )

    actual = {row.doc_id: row for row in result}
    assert [actual[i].text for i in range(len(originals))] == [
        t or "" for t in originals
    ]
    assert [actual[i].n_repeats for i in range(len(EDGE_CASE_TEXTS) + 2)] == [0] * 11
    for doc_id, (words, text) in enumerate(zip(passages, duplicates), 100):
        remaining_words = actual[doc_id].text.replace(",", "").split()
        assert (
            remaining_words[:90] + remaining_words[-70:]
            == text.split()[:90] + text.split()[-70:]
        )
        assert len(remaining_words) - 160 <= min(len(words) - 34, 2 * 16)
        assert actual[doc_id].removed_bytes == len(text) - len(actual[doc_id].text)
    assert actual[None].removed_bytes > 0.8 * len(duplicates[0])


def test_removes_short_paragraphs_only_in_long_duplicate_runs(spark):
    rng = random.Random(12)
    originals = [random_words(rng, 25) for _ in range(3)]
    a, b, c = (" ".join([*words[:-1], "changed"]) for words in originals)
    unique_tail, unique_middle = (" ".join(random_words(rng, 20)) for _ in range(2))
    texts = [
        "\n".join(map(" ".join, originals)),
        f"{a}\n\n{b}\n{unique_tail}",
        f"{a}\n{unique_middle}\n{c}",
        c,
    ]
    actual = collect_by_id(
        deduplicate_passages(make_corpus(spark, [*enumerate(texts), (3, c)]))
    )
    assert [actual[doc_id].text for doc_id in range(4)] == [
        texts[0],
        f"\n{unique_tail}",
        *texts[2:],
    ]
    assert [(repeat.keep_id, repeat.removed) for repeat in actual[1].repeats] == [
        (0, True)
    ] * 2


def test_removes_duplicate_passage_at_exact_boundaries(spark):
    rng = random.Random(13)
    passages = [random_words(rng, length) for length in (50, 51, 60, 75, 200)]
    # Most excerpts first occur in a truncated copy; the passage ends first occur in the second copy.
    copies = [words[2:-2] for words in passages] + passages + passages
    fillers = [[f"h{doc_id}x{i}" for i in range(200)] for doc_id in range(len(copies))]
    texts = [
        " ".join(["ä", *filler[:100], *words, *filler[100:]])
        for filler, words in zip(fillers, copies)
    ]
    actual = collect_by_id(deduplicate_passages(make_corpus(spark, enumerate(texts))))
    remainders = copies[:5] + [words[:2] + words[-2:] for words in passages] + [[]] * 5
    for doc_id, (filler, remainder) in enumerate(zip(fillers, remainders)):
        assert actual[doc_id].text.split() == [
            "ä",
            *filler[:100],
            *remainder,
            *filler[100:],
        ]


@pytest.mark.parametrize("sides_per_lane", [2**14, 8])
def test_removes_passage_with_varying_boundaries_without_row_explosion(
    spark, monkeypatch, sides_per_lane
):
    row_counts = []
    original_table = ScratchTables.table

    def table_spy(scratch, df, purpose):
        staged_df = original_table(scratch, df, purpose)
        if "leftwards" in staged_df.columns:
            row_counts.append(staged_df.count())
        return staged_df

    monkeypatch.setattr(ScratchTables, "table", table_spy)
    monkeypatch.setattr(passage_dedup, "_SIDES_PER_LANE", sides_per_lane, raising=False)
    rng = random.Random(14)
    seen = set()
    rows = []
    expected = []
    for doc_id in range(40):
        passage = [f"p{i}" for i in range(rng.randrange(15), rng.randrange(65, 80))]
        filler = [f"h{doc_id}x{i}" for i in range(200)]
        rows.append((doc_id, " ".join([*filler[:100], *passage, *filler[100:]])))
        expected.append(
            [
                *filler[:100],
                *(word for word in passage if word not in seen),
                *filler[100:],
            ]
        )
        seen.update(passage)
    actual = collect_by_id(deduplicate_passages(make_corpus(spark, rows + rows[:3])))
    assert [actual[doc_id].text.split() for doc_id in range(40)] == expected
    assert sides_per_lane < len(rows) or max(row_counts) == row_counts[0]


def test_handles_empty_input(spark):
    assert deduplicate_passages(make_corpus(spark, [])).isEmpty()
