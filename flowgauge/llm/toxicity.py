"""Toxicity scoring with multiple-instance learning: learn sentence scores from document labels."""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from flowgauge.functions.values import total
from flowgauge.llm.common import arrays
from flowgauge.llm.common.arrays import Batches, column_to_numpy
from flowgauge.llm.common.documents import DOC_TYPE, select_keyed_text, get_valid_labels
from flowgauge.llm.common.words import WHITESPACE, Words, split_words
from flowgauge.llm.noisy_or import (
    Bags,
    hazard_to_probability,
    fit_noisy_or,
    compute_hazards,
)
from flowgauge.sources.files import ScratchTables

_IS_SENTENCE_END = np.isin(np.arange(256), list(b".!?"))
_IS_WHITESPACE = np.isin(np.arange(256), list(WHITESPACE))
# Prefix lengths in bytes, used as stems so that inflected forms of a word share features.
_STEM_BYTES = range(4, 9)
# Assumed fraction of a cue's occurrences that are due to toxicity; the rest are benign.
_TOXIC_FRACTION = 0.5
# Minimum log-likelihood ratio to select a feature. The false positive rate is at most 1 in 148.
_MIN_EVIDENCE = 5
_SCORES_SCHEMA = (
    f"doc {DOC_TYPE}, score double, n_sentences long,"
    " offending array<struct<start: long, end: long, score: double, sentence: string>>"
)


class ToxicityModel(NamedTuple):
    """Sorted hashes of the selected words and stems (cues), their weights and the noisy-OR leak."""

    cues: np.ndarray
    weights: np.ndarray
    leak: float


class _Sentences(NamedTuple):
    """Sentence s is `raw[starts[s]:ends[s]]`, and sentence `holders[i]` contains cue `cues[i]`."""

    starts: np.ndarray
    ends: np.ndarray
    texts: np.ndarray
    holders: np.ndarray
    cues: np.ndarray


def fit_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    *,
    max_examples: int = 200_000,
    max_bytes: int = 2**30,
    max_cue_uses: int = 2_000_000,
) -> ToxicityModel:
    """Fit a sentence-level toxicity model from document-level `labels` (`doc_id, label`).

    Samples at most `max_examples` labelled documents and about `max_bytes` of text. Every word and
    stem in their full texts is tested in Spark for association with label 1, and all that pass are
    selected as cues. Cue weights are fitted on the same documents, downsampled if cues occur more
    than `max_cue_uses` times. Invalid labels are ignored. Without positive labels, the model
    classifies nothing as toxic.
    """
    with ScratchTables() as scratch:
        valid_labels = scratch.table(get_valid_labels(labels), "toxicity-labels")
        sampled_labels = (
            _sample_documents(valid_labels, F.lit(1), max_examples)
            .orderBy("doc_id")
            .limit(max_examples)
        )
        labelled = (
            select_keyed_text(docs)
            .select("doc.doc_id", "text")
            .join(F.broadcast(sampled_labels), "doc_id")
        )
        examples = scratch.table(labelled, "toxicity-examples")
        examples = _sample_documents(examples, F.octet_length("text"), max_bytes)
        cues = _select_toxic_features(examples)
        bags = scratch.table(_build_sentence_bags(examples, cues), "toxicity-bags")
        sampled_bags = (
            _sample_documents(bags, F.size("cues") + 1, max_cue_uses)
            .toArrow()
            .sort_by("doc_id")
        )
    weights, leak = fit_noisy_or(_to_bags(sampled_bags), len(cues))
    return ToxicityModel(cues[weights > 0], weights[weights > 0], leak)


def score_toxicity(
    docs: DataFrame, model: ToxicityModel, *, threshold: float = 0.5
) -> DataFrame:
    """Score each sentence, and each document as the probability that any sentence in it is toxic.

    Returns `doc_id, score, predicted, n_sentences, offending, doc` for every row, including
    duplicates. `offending` lists `start, end, score, sentence` for sentences at or above the
    threshold, and always includes the highest-scoring sentence of a document predicted toxic.
    Null text or text without words is scored from the leak term alone.
    """

    def score_batches(batches: Batches) -> Iterator[pa.RecordBatch]:
        for batch in arrays.split_text_batches(batches, arrays.LARGE_PORTION):
            yield _score_batch(batch, model, threshold)

    predicted = (F.col("score") >= threshold).cast("int").alias("predicted")
    scored = select_keyed_text(docs).mapInArrow(score_batches, _SCORES_SCHEMA)
    return scored.select(
        "doc.doc_id", "score", predicted, "n_sentences", "offending", "doc"
    )


def _sample_documents(df: DataFrame, weight: Column, target_weight: int) -> DataFrame:
    """Sample documents deterministically to about `target_weight`; keep all if they total less."""
    total_weight = df.agg(F.sum(weight)).first()[0] or 1
    return df.where(
        F.pmod(F.xxhash64("doc_id", F.lit(target_weight)), F.lit(total_weight))
        < target_weight
    )


def _select_toxic_features(examples: DataFrame) -> np.ndarray:
    """Select features that occur in toxic documents more often than document length explains.

    A benign word is assumed to occur in documents in proportion to their size, and a toxic word
    uniformly across toxic documents. The likelihood ratio makes a short toxic document strong
    evidence and a long one weak. Each distinct word in a document adds one vote (the document's
    log-likelihood ratio) to itself and to each of its stems.
    """
    size = F.octet_length("text") + 1
    total_size, toxic_count = examples.agg(
        total(size), F.count_if(F.col("label") == 1)
    ).first()
    lift = F.col("label") * (total_size / max(toxic_count, 1)) / size
    log_likelihood_ratio = F.log(1 - _TOXIC_FRACTION + _TOXIC_FRACTION * lift)
    selected_features = (
        examples.select("text", log_likelihood_ratio.alias("vote"))
        .mapInArrow(_compute_feature_votes, "cue long, vote double")
        .groupBy("cue")
        .agg(F.sum("vote").alias("evidence"))
        .where(F.col("evidence") >= _MIN_EVIDENCE)
        .select("cue")
    )
    return np.sort(selected_features.toArrow()["cue"].to_numpy())


def _compute_feature_votes(batches: Batches) -> Iterator[pa.RecordBatch]:
    for batch in arrays.split_text_batches(batches, arrays.LARGE_PORTION):
        words = split_words(batch["text"])
        text_indices = arrays.offsets_to_segment_ids(words.bounds)
        _, first_indices = np.unique(
            words.hashes() + text_indices.view(np.uint64), return_index=True
        )
        distinct_words = words._replace(
            starts=words.starts[first_indices], ends=words.ends[first_indices]
        )
        features, word_offsets = _extract_features(distinct_words)
        votes = np.repeat(
            column_to_numpy(batch, "vote")[text_indices[first_indices]],
            np.diff(word_offsets),
        )
        vocabulary, vocab_indices = np.unique(features, return_inverse=True)
        yield pa.record_batch(
            {"cue": vocabulary, "vote": np.bincount(vocab_indices, votes).astype(float)}
        )


def _extract_features(words: Words) -> tuple[np.ndarray, np.ndarray]:
    """Return the hashes of all words and their stems, and each word's offsets into that array."""
    lengths = words.ends - words.starts
    offsets = arrays.lengths_to_offsets(
        1 + sum(lengths >= size for size in _STEM_BYTES)
    )
    features = np.empty(offsets[-1], np.uint64)
    prefixes = words.leading_bytes(words.starts, lengths)
    features[offsets[:-1]] = words.hashes()
    for stem_index, size in enumerate(_STEM_BYTES, 1):
        word_indices = np.flatnonzero(lengths >= size)
        features[offsets[word_indices] + stem_index] = arrays.mix64(
            prefixes[word_indices] & 256**size - 1
        )
    return features.view(np.int64), offsets


def _split_sentences(words: Words, cues: np.ndarray) -> _Sentences:
    """Split on newlines and on whitespace after `.`, `!` or `?`; drop segments without words."""
    spaces = np.flatnonzero(_IS_WHITESPACE[words.raw])
    ends = spaces[
        _IS_SENTENCE_END[words.raw[spaces - 1]] | (words.raw[spaces] == ord("\n"))
    ]
    starts = np.append(0, ends[:-1] + 1)
    has_words = words.before(ends) > words.before(starts)
    starts, ends = starts[has_words], ends[has_words]

    features, word_offsets = _extract_features(words)
    cue_indices = arrays.lookup_indices(cues, features)
    matches = np.flatnonzero(cue_indices >= 0)
    sentence_indices = (
        np.searchsorted(word_offsets[words.before(starts)], matches, "right") - 1
    )
    sentence_indices, cue_indices = np.divmod(
        arrays.count_unique(sentence_indices << 32 | cue_indices[matches])[0], 2**32
    )
    return _Sentences(
        starts, ends, words.text_at(starts), sentence_indices, cue_indices
    )


def _build_sentence_bags(examples: DataFrame, cues: np.ndarray) -> DataFrame:
    def featurize_batches(batches: Batches) -> Iterator[pa.RecordBatch]:
        for batch in arrays.split_text_batches(batches, arrays.LARGE_PORTION):
            sentences = _split_sentences(split_words(batch["text"]), cues)
            offsets = np.searchsorted(
                sentences.texts[sentences.holders], np.arange(len(batch) + 1)
            )
            list_columns = [
                arrays.to_list_column(values, offsets)
                for values in (sentences.holders, sentences.cues)
            ]
            names = ["doc_id", "label", "sentences", "cues"]
            yield pa.record_batch(
                [batch["doc_id"], batch["label"], *list_columns], names
            )

    schema = "doc_id long, label int, sentences array<long>, cues array<long>"
    return examples.mapInArrow(featurize_batches, schema)


def _to_bags(table: pa.Table) -> Bags:
    sentences = table["sentences"].combine_chunks()
    cues = table["cues"].combine_chunks()
    keys = (
        sentences.value_parent_indices().to_numpy() << 32
        | sentences.flatten().to_numpy()
    )
    distinct_keys, instances = np.unique(keys, return_inverse=True)
    return Bags(
        table["label"].to_numpy(),
        distinct_keys >> 32,
        instances,
        cues.flatten().to_numpy(),
    )


def _score_batch(
    batch: pa.RecordBatch, model: ToxicityModel, threshold: float
) -> pa.RecordBatch:
    words = split_words(batch["text"])
    sentences = _split_sentences(words, model.cues)
    hazards = compute_hazards(
        sentences.holders, model.weights[sentences.cues], len(sentences.texts)
    )
    offsets = np.searchsorted(sentences.texts, np.arange(len(batch) + 1))
    scores = hazard_to_probability(
        model.leak + arrays.reduce_segments(np.add, hazards, offsets)
    )

    is_most_toxic = (
        hazards == arrays.reduce_segments(np.maximum, hazards, offsets)[sentences.texts]
    )
    is_offending = (hazard_to_probability(hazards) >= threshold) | is_most_toxic & (
        scores >= threshold
    )[sentences.texts]
    starts = sentences.starts[is_offending]
    ends = sentences.ends[is_offending]
    text_indices = sentences.texts[is_offending]
    excerpts = [
        words.raw[s:e].tobytes().decode(errors="replace") for s, e in zip(starts, ends)
    ]
    text_starts = words.text_bounds[text_indices]
    offending = pa.StructArray.from_arrays(
        [
            starts - text_starts,
            ends - text_starts,
            hazard_to_probability(hazards[is_offending]),
            pa.array(excerpts, pa.string()),
        ],
        ["start", "end", "score", "sentence"],
    )
    columns = {
        "doc": batch["doc"],
        "score": scores,
        "n_sentences": np.diff(offsets),
        "offending": arrays.to_list_column(
            offending, np.searchsorted(text_indices, np.arange(len(offsets)))
        ),
    }
    return pa.record_batch(columns)
