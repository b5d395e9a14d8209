"""Tests lattice marginals against full enumeration and the unigram baseline against word counts."""

import os
import tracemalloc
from collections import Counter
from math import exp, log, log10, prod
from random import Random

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import expr

from flightmart.llm import jobs, lattice
from flightmart.llm.lattice import Vocabulary
from flightmart.llm.likelihood import fit_likelihood
from tests.llm.corpus import (
    SYLLABLES,
    sort_by_id,
    documents,
    make_edge_case_rows,
    split_ascii_words,
    generate_text,
)

PIECES = [" ", " a", " an", "ana", "na", "n", "a", "é", *SYLLABLES]
VOCABULARY = Vocabulary.of(
    {piece.encode(): 1 / rank for rank, piece in enumerate(PIECES, 1)}
)
WORDS = ["a", "ananana", "béne", "語", "decorsí"]


def enumerate_segmentations(suffix: bytes) -> list[list[int]]:
    if not suffix:
        return [[]]
    return [
        [piece_id, *remaining_ids]
        for piece_id, piece in enumerate(VOCABULARY.pieces)
        if suffix.startswith(piece)
        for remaining_ids in enumerate_segmentations(suffix[len(piece) :])
    ]


def enumerate_weighted_segmentations(word: str) -> list[tuple[list[int], float]]:
    segmentations = enumerate_segmentations(f" {word}".encode())
    return [
        (piece_ids, prod(exp(VOCABULARY.log_probs[piece_id]) for piece_id in piece_ids))
        for piece_ids in segmentations
    ]


def test_marginal_equals_sum_over_all_segmentations():
    expected = [
        log(sum(weight for _, weight in enumerate_weighted_segmentations(word)))
        for word in WORDS
    ]
    assert VOCABULARY.word_log_probs(pa.array(WORDS)) == pytest.approx(expected)


def test_chunking_long_words_preserves_results_and_reduces_memory(monkeypatch):
    long_word = generate_text(Random(0), 2000).replace(" ", "")
    words = pa.array(["na", long_word, "an" * 200, "a", "語" * 34])
    word_counts = np.arange(1, 6)

    def run_with_memory_tracing() -> tuple[np.ndarray, np.ndarray, int]:
        tracemalloc.start()
        results = VOCABULARY.word_log_probs(words), VOCABULARY.expected_counts(
            words, word_counts
        )
        _, peak = tracemalloc.get_traced_memory()
        tracemalloc.stop()
        return *results, peak

    scores, piece_counts, unchunked_peak = run_with_memory_tracing()
    monkeypatch.setattr(lattice, "LATTICE_BYTES", 100)
    *results, peak = run_with_memory_tracing()
    assert (
        results == [pytest.approx(scores), pytest.approx(piece_counts)]
        and peak < unchunked_peak / 5
    )


def test_expected_counts_average_over_all_segmentations():
    expected = np.zeros(len(VOCABULARY.log_probs))
    word_counts = np.arange(1, len(WORDS) + 1)
    for word, count in zip(WORDS, word_counts, strict=True):
        segmentations = enumerate_weighted_segmentations(word)
        for piece_ids, weight in segmentations:
            np.add.at(
                expected,
                piece_ids,
                count * weight / sum(weight for _, weight in segmentations),
            )
    assert VOCABULARY.expected_counts(pa.array(WORDS), word_counts) == pytest.approx(
        expected
    )


def test_very_long_word_does_not_underflow():
    short_log_prob, long_log_prob = VOCABULARY.word_log_probs(
        pa.array(["x", "x" * 5000])
    )
    piece_log_prob = VOCABULARY.log_probs[VOCABULARY.pieces.index(b"x")]
    assert long_log_prob == pytest.approx(short_log_prob + 4999 * piece_log_prob)


def test_loaded_vocabulary_is_normalized_and_scores_real_words_higher():
    vocabulary = Vocabulary.read(
        f"{os.environ['TOKENIZER_DIR']}/{jobs.SUBWORD_VOCABULARY}"
    )
    assert np.exp(vocabulary.log_probs).sum() == pytest.approx(1)
    real_log_prob, shuffled_log_prob = vocabulary.word_log_probs(
        pa.array(["language", "gnlgaaue"])
    )
    assert real_log_prob > shuffled_log_prob + 10


@pytest.mark.parametrize(
    ("n_training", "n_common_words"), [(30, 2**19), (30, 40), (0, 40)]
)
def test_scores_match_python_reference(spark, n_training, n_common_words):
    rows = [
        *((i, generate_text(Random(i), 60)) for i in range(25)),
        *make_edge_case_rows(),
    ]
    train_rows = rows[:n_training]
    model = fit_likelihood(
        documents(spark, train_rows), VOCABULARY, n_common_words=n_common_words
    )
    counts = Counter(
        token for _, text in train_rows for token in [*split_ascii_words(text), "end"]
    )
    assert model.n_tokens == counts.total()

    actual = sort_by_id(model.score(documents(spark, rows)).collect())
    for (doc_id, text), row in zip(sort_by_id(rows), actual, strict=True):
        words = split_ascii_words(text)
        token_counts = [counts[token] for token in [*words, "end"]]
        baseline = sum(
            log10((n + 1) / (counts.total() + len(counts) + 1)) for n in token_counts
        )
        word_log_probs = model.vocabulary.word_log_probs(pa.array(words, pa.string()))
        score = (word_log_probs.sum() + model.vocabulary.end_log_prob) / log(10)
        assert row == pytest.approx(
            (doc_id, len(token_counts), sum(map(bool, token_counts)), baseline, score)
        )
    assert model.score(documents(spark, [])).isEmpty()


def test_adapting_weights_increases_held_out_likelihood(spark):
    train_df = documents(spark, [(i, generate_text(Random(i), 200)) for i in range(30)])
    adapted = fit_likelihood(train_df, VOCABULARY, rounds=2, prior_uses=100).vocabulary
    held_out_words = pa.array(generate_text(Random(99), 200).split())
    assert adapted.pieces == VOCABULARY.pieces
    assert np.exp(adapted.log_probs).sum() == pytest.approx(1)
    assert (
        adapted.word_log_probs(held_out_words).sum()
        > 0.7 * VOCABULARY.word_log_probs(held_out_words).sum()
    )


def test_low_quality_held_out_text_has_lower_likelihood(spark, sample):
    scored_df = jobs.score_likelihood(spark, sample).filter("held_out")
    labelled_df = scored_df.join(jobs.read_table(spark, sample, "labels"), "doc_id")
    token_score_by_quality = dict(
        labelled_df.groupBy("quality").agg(expr("avg(score / n_tokens)")).collect()
    )
    assert token_score_by_quality[0] < token_score_by_quality[1] - 0.5
