"""Tests for error-correcting output codes and language identification on synthetic languages."""

from collections import Counter
from math import exp, log, log1p
from random import Random
from statistics import fmean

import numpy as np
import pytest
from pyspark.sql.functions import expr

from flightmart.llm import jobs
from flightmart.llm.language import (
    NGRAMS,
    Decoder,
    fit_language_identifier,
    make_codewords,
)
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, make_df, generate_text

SYLLABLES = {
    f"l{number}": generate_text(Random(number), 25, alphabet).split()
    for number, alphabet in enumerate(
        ["abcdeiklmnorstu"] * 7 + ["абвгдеио", "日本語の文章です"]
    )
}


def make_labelled_df(spark, rows):
    return make_df(spark, rows, "doc_id long, text string, lang string")


def predict_languages(spark, identifier, texts):
    predictions_df = documents(spark, enumerate(texts)).select(
        "doc_id", identifier.predict("text")
    )
    return [prediction for _, prediction in sorted(predictions_df.collect())]


@pytest.fixture(scope="module")
def identifier(spark):
    rng = Random(0)
    languages = enumerate([*SYLLABLES] * 20)
    rows = [(i, generate_text(rng, 60, SYLLABLES[lang]), lang) for i, lang in languages]
    edge_case_rows = [
        (500, None, "l0"),
        (501, "12", "l1"),
        (502, "ab", None),
        (None, *rows[0][1:]),
        rows[1],
    ]
    return fit_language_identifier(
        make_labelled_df(spark, [*rows, *edge_case_rows]), calibration_rows=15
    )


@pytest.mark.parametrize(
    ("n_languages", "n_corrected"), [(4, 1), (6, 7), (9, 5), (40, 8)]
)
def test_decoder_corrects_bit_errors(n_languages, n_corrected):
    codewords = make_codewords(n_languages)
    ones = np.ones(codewords.shape[1])
    decoder = Decoder(
        list(map(str, range(n_languages))), codewords, ones, 0 * ones, ones / len(ones)
    )
    flips = np.tile(
        np.where(np.arange(len(ones)) < n_corrected, -1, 1), (n_languages, 1)
    )
    for seed in range(20):
        margins = 3.0 * codewords * np.random.default_rng(seed).permuted(flips, axis=1)
        assert decoder.chances(margins).argmax(axis=1).tolist() == list(
            range(n_languages)
        )


def test_decoder_downweights_unreliable_bits():
    codewords = make_codewords(3)
    margins = np.array([[1.0, -1.0, -9.0]])
    predictions = [
        Decoder(["a", "b", "c"], codewords, np.ones(3), np.zeros(3), reliability)
        .chances(margins)
        .argmax()
        for reliability in (np.full(3, 1 / 3), np.array([0.49, 0.49, 0.02]))
    ]
    assert predictions == [2, 0]


def test_predicts_language_of_unseen_texts(spark, identifier):
    rng, expected = Random(1), [*SYLLABLES] * 10
    texts = [generate_text(rng, 25, SYLLABLES[lang]).upper() for lang in expected]
    predictions = predict_languages(spark, identifier, texts)
    assert [row.lang for row in predictions] == expected
    assert not any(row.ambiguous for row in predictions)


def test_scores_full_text_and_flags_mixed_languages_as_ambiguous(spark, identifier):
    l0_text, l1_text = (
        generate_text(Random(2), 20_000, SYLLABLES[lang]) for lang in ("l0", "l1")
    )
    mixed_texts = [
        f"{l0_text[:n]} {l1_text[: 10_000 - n]}" for n in range(4000, 6000, 100)
    ]
    mostly_l1, *mixed_predictions = predict_languages(
        spark, identifier, [f"{l0_text[:9000]} {l1_text}", *mixed_texts]
    )
    assert (mostly_l1.lang, mostly_l1.ambiguous) == ("l1", False)
    assert any(
        row.ambiguous and {row.lang, row.runner_up} == {"l0", "l1"}
        for row in mixed_predictions
    )


def test_only_text_without_letters_is_undetermined(spark, identifier):
    texts = [*EDGE_CASE_TEXTS, "\N{COMBINING ACUTE ACCENT}"]
    for text, row in zip(
        texts, predict_languages(spark, identifier, texts), strict=True
    ):
        assert (row.lang in SYLLABLES) == any(map(str.isalpha, text or ""))
        assert (row.lang == "und") == (row.score == 0) and 0 <= row.score <= 1


@pytest.mark.parametrize(
    ("rows", "expected"), [([], ("und", 0)), ([(1, "abc", "xx")], ("xx", 1))]
)
def test_predicts_with_zero_or_one_training_language(spark, rows, expected):
    (prediction,) = predict_languages(
        spark, fit_language_identifier(make_labelled_df(spark, rows)), ["text"]
    )
    assert (prediction.lang, prediction.score, prediction.runner_up) == (
        *expected,
        None,
    )


def get_ngram_buckets(text: str) -> list[int]:
    padded = [f"\0\0\0{word}\0" for word in text.split()]
    ngrams = (
        w[end - n : end]
        for w in padded
        for end in range(4, len(w) + 1)
        for n in range(1, 5)
    )
    return list(map(NGRAMS.bucket, ngrams))


def test_scores_match_python_reference(spark):
    rng, languages = Random(3), ["l0", "l1", "l2"]
    rows = [
        (i, generate_text(rng, 30, SYLLABLES[lang]), lang)
        for i, lang in enumerate(languages * 4)
    ]
    identifier = fit_language_identifier(make_labelled_df(spark, rows))
    decoder = identifier.decoder
    bucket_counts = [
        Counter(get_ngram_buckets(" ".join(row[1] for row in rows[i::3])))
        for i in range(3)
    ]

    def compute_weight(bit: int, bucket: int) -> float:
        freqs = [counts[bucket] / counts.total() for counts in bucket_counts]
        freqs_by_sign = {1: [], -1: []}
        for freq, codeword in zip(freqs, decoder.codewords, strict=True):
            freqs_by_sign[codeword[bit]].append(freq + 0.01 * (fmean(freqs) + 2**-17))
        return log(fmean(freqs_by_sign[1]) / fmean(freqs_by_sign[-1]))

    texts = [
        generate_text(rng, n, SYLLABLES["l0"] + SYLLABLES["l2"]) for n in range(1, 9)
    ]
    for text, prediction in zip(
        texts, predict_languages(spark, identifier, texts), strict=True
    ):
        buckets, odds = get_ngram_buckets(text), [1.0] * 3
        for bit in range(3):
            margin = decoder.slopes[bit] * fmean(
                compute_weight(bit, bucket) for bucket in buckets
            )
            margin = (
                (margin + decoder.intercepts[bit]) * len(buckets) / (len(buckets) + 20)
            )
            for i in range(3):
                loss = log1p(exp(-decoder.codewords[i, bit] * margin))
                odds[i] *= exp(-2 * decoder.reliability[i, bit] * loss)
        assert prediction.lang == languages[odds.index(max(odds))]
        assert prediction.score == pytest.approx(max(odds) / sum(odds), rel=1e-4)


def test_ties_between_languages_are_broken_alphabetically(spark):
    identifier = fit_language_identifier(
        make_labelled_df(spark, [(1, "same", "zz"), (2, "same", "aa")])
    )
    assert predict_languages(spark, identifier, ["same"]) == [("aa", 0.5, "zz", True)]


def test_scales_to_300_languages(spark):
    rng = Random(4)
    scripts = [
        [chr(0x4E00 + 4 * lang_idx + char_idx) for char_idx in range(4)]
        for lang_idx in range(300)
    ]
    rows = [
        (i, generate_text(rng, 20, scripts[i % 300]), str(i % 300)) for i in range(600)
    ]
    identifier = fit_language_identifier(make_labelled_df(spark, rows))
    predictions = predict_languages(
        spark, identifier, [generate_text(rng, 20, script) for script in scripts]
    )
    assert [row.lang for row in predictions] == [row[2] for row in rows[:300]]


def test_held_out_accuracy_on_sample(spark, sample):
    predictions_df = jobs.identify_languages(spark, sample).filter("held_out")
    predictions_df = predictions_df.join(
        jobs.read_table(spark, sample, "documents"), "doc_id"
    )
    assert predictions_df.agg(expr("avg(int(lang = lang_pred))")).first()[0] >= 0.98
