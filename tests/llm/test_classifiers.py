"""Tests for the quality and toxicity classifiers on held-out labels and edge cases."""

import math
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from flowgauge.llm import queries, recipe, tables
from flowgauge.llm.quality import classify_quality, fit_quality
from flowgauge.llm.text_statistics import (
    MAGNITUDE_STATISTICS,
    RATIO_STATISTICS,
    STATISTICS,
    text_statistics,
)
from flowgauge.llm.toxicity import fit_toxicity, score_toxicity
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    random_words,
    collect_by_id,
    make_corpus,
    labels,
)

EDGE_CASE_ROWS = [
    *enumerate(EDGE_CASE_TEXTS, 1000),
    (None, "no id"),
    (2000, "twice"),
    (2000, "twice"),
]
EDGE_CASE_LABELS = [(None, 1), (1000, None), (1001, 7), (2000, 0), (2000, 1), (9999, 1)]


def collect_holdout_predictions(spark, data_dir, query, label):
    labels_df = tables.labels(spark, data_dir, label)
    scores = query(spark, data_dir).where("held_out").join(labels_df, "doc_id")
    return np.array(scores.select("label", "predicted").collect()).T


def test_quality_on_held_out_documents(spark, large_sample_dir):
    y_true, y_pred = collect_holdout_predictions(
        spark, large_sample_dir, queries.quality_scores, "quality"
    )
    assert y_pred[y_true == 1].mean() > 0.99 and y_pred[y_true == 0].mean() < 0.05


@pytest.mark.parametrize("sample", ["sample_dir", "large_sample_dir"])
def test_toxicity_on_held_out_documents(spark, request, sample):
    data_dir = request.getfixturevalue(sample)
    y_true, y_pred = collect_holdout_predictions(
        spark, data_dir, queries.toxicity_scores, "toxic"
    )
    assert y_pred[y_true == 1].mean() > 0.9 and y_pred[y_true == 0].mean() < 0.02


@pytest.mark.parametrize("settings", [recipe.QUALITY, recipe.TOXICITY])
def test_training_labels_exclude_held_out_fold(spark, sample_dir, settings):
    fold = F.crc32(F.col("doc_id").cast("string")) % settings.folds
    train_folds = {
        row[0]
        for row in settings.training_labels(spark, sample_dir).select(fold).collect()
    }
    assert train_folds == set(range(settings.folds)) - {settings.held_out_fold}


def test_text_statistics_match_hand_computed_values(spark):
    docs = make_corpus(spark, [(1, "Ab cdef 12.\n\nab CDEF 12!"), (2, None)])
    actual = collect_by_id(text_statistics(docs).select("doc.doc_id", "*"))
    assert [
        math.expm1(actual[1][name]) for name in MAGNITUDE_STATISTICS
    ] == pytest.approx([6, 16 / 6, 3])
    expected_ratios = [
        5 / 24,
        4 / 24,
        1 / 24,
        1 / 24,
        4 / 6,
        3 / 6,
        1 / 6,
        1 / 4,
        1 / 2,
    ]
    assert [
        math.sin(actual[1][name]) ** 2 for name in RATIO_STATISTICS
    ] == pytest.approx(expected_ratios)
    assert {actual[2][name] for name in STATISTICS} == {0}


def test_log_odds_are_differences_of_normal_log_densities(spark, sample_dir):
    statistics = text_statistics(tables.documents(spark, sample_dir))
    labels_df = tables.labels(spark, sample_dir, "quality")
    labelled_df = statistics.select("doc.doc_id", *STATISTICS).join(labels_df, "doc_id")
    rows = labelled_df.drop("doc_id").collect()
    features = np.array(rows)[:, :-1]
    y_true = np.array(rows)[:, -1]
    class_samples = [features[y_true == label] for label in (0, 1)]
    pooled_cov = sum(
        np.cov(samples.T, bias=True) * len(samples) for samples in class_samples
    ) / len(features)

    def log_density(samples):
        covariance = (
            0.7 * np.cov(samples.T, bias=True)
            + 0.3 * pooled_cov
            + 1e-5 * np.eye(len(pooled_cov))
        )
        centered = features - samples.mean(axis=0)
        distances = (centered @ np.linalg.inv(covariance) * centered).sum(axis=1)
        return (
            np.log(len(samples) + 1)
            - (np.linalg.slogdet(covariance)[1] + distances) / 2
        )

    model = fit_quality(statistics, labels_df, shrinkages=[0.3])
    expected = log_density(class_samples[1]) - log_density(class_samples[0])
    assert model.log_odds(features) == pytest.approx(expected, rel=1e-6)


@pytest.mark.parametrize(
    ("known", "score"), [([], 1 / 2), ([(1003, 1), (1004, 1)], 3 / 4)]
)
def test_quality_falls_back_to_smoothed_prior_when_a_class_is_missing(
    spark, known, score
):
    actual = classify_quality(
        make_corpus(spark, EDGE_CASE_ROWS), labels(spark, EDGE_CASE_LABELS + known)
    ).collect()
    assert [row[1:3] for row in actual] == [(pytest.approx(score), 1)] * len(
        EDGE_CASE_ROWS
    )


def test_quality_trains_on_one_example_per_class(spark):
    actual = collect_by_id(
        classify_quality(
            make_corpus(spark, EDGE_CASE_ROWS), labels(spark, [(1004, 1), (1006, 0)])
        )
    )
    assert all(0 <= row.score <= 1 for row in actual.values())
    assert (actual[1004].predicted, actual[1006].predicted) == (1, 0)


def test_locates_toxic_sentence_from_document_labels(spark):
    rng = random.Random(11)
    rows = []
    toxic_sentences = {}
    for doc_id in range(400):
        sentences = [
            " ".join(random_words(rng, 8, 300)) + "." for _ in range(rng.randint(2, 9))
        ]
        if doc_id % 5 == 0:
            # A synthetic toxic word whose held-out variants never appear in training.
            toxic_sentences[doc_id] = f"Süß {sentences.pop()[:-1]} Grobnak{doc_id}!"
            sentences.insert(rng.randrange(len(sentences)), toxic_sentences[doc_id])
        rows.append((doc_id, rng.choice(" \n").join(sentences)))
    docs = make_corpus(spark, rows + EDGE_CASE_ROWS + [(3000, "Fine. " * 200_000)])
    label_rows = [(doc_id, int(doc_id in toxic_sentences)) for doc_id in range(300)]
    model = fit_toxicity(
        docs, labels(spark, label_rows + EDGE_CASE_LABELS), max_examples=250
    )
    actual = score_toxicity(docs, model).collect()
    assert len(actual) == docs.count()
    for row in actual:
        assert row.predicted == (row.doc_id in toxic_sentences)
        assert [span.sentence for span in row.offending] == [
            toxic_sentences.get(row.doc_id)
        ] * row.predicted
        for span in row.offending:
            assert (
                rows[row.doc_id][1].encode()[span.start : span.end].decode()
                == span.sentence
            )
            assert 1 - row.score == pytest.approx(
                (1 - span.score) * math.exp(-model.leak)
            )


def test_ignores_benign_cooccurring_words_in_long_toxic_documents(spark):
    # A synthetic toxic word, and a synthetic benign word that appears only in long toxic documents.
    rng = random.Random(5)
    clean_texts = [" ".join(random_words(rng, 20, 300)) for _ in range(100)]
    long_texts = [
        " ".join(random_words(rng, 3000, 300)) + ". Grobnak velmit!" for _ in range(4)
    ]
    texts = [*clean_texts, *long_texts, *["Grobnak!"] * 8]
    labels_df = labels(
        spark, [(doc_id, int("Grobnak" in text)) for doc_id, text in enumerate(texts)]
    )
    model = fit_toxicity(make_corpus(spark, list(enumerate(texts))), labels_df)
    actual = collect_by_id(
        score_toxicity(
            make_corpus(spark, [(1, "velmit"), (2, ""), (3, "grobnak")]), model
        )
    )
    assert actual[1].score == actual[2].score < 0.1 and actual[3].predicted


def test_learns_no_cues_from_documents_without_words(spark):
    model = fit_toxicity(
        make_corpus(spark, [(1, None), (2, "?!")]), labels(spark, [(1, 1), (2, 0)])
    )
    assert len(model.cues) == 0 and model.leak == pytest.approx(math.log(2), rel=0.01)


def test_handles_empty_corpus_and_labels(spark):
    empty_docs = make_corpus(spark, [])
    edge_case_docs = make_corpus(spark, EDGE_CASE_ROWS)
    empty_labels = labels(spark, [])
    assert classify_quality(empty_docs, empty_labels).isEmpty()
    model = fit_toxicity(empty_docs, empty_labels)
    assert score_toxicity(empty_docs, model).isEmpty()
    assert not any(
        row.predicted for row in score_toxicity(edge_case_docs, model).collect()
    )
