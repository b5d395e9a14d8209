"""Tests for batched word, term and n-gram processing against plain Python references."""

from collections import Counter

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col, lit, unhex, when

from flightmart.llm.fitting import fit_logistic, sample_per_label, sigmoid
from flightmart.llm.spelling import NgramHashing, Spelling, Terms
from flightmart.llm.text import Words, map_texts, batch_slices, word_cache
from tests.llm.corpus import documents, make_edge_case_rows

TEXTS = st.lists(st.text("aBé語1. \t\n\x0b\N{NO-BREAK SPACE}", max_size=12), max_size=6)


@given(TEXTS)
@settings(deadline=None)
def test_words_are_split_on_ascii_whitespace(texts):
    sliced = pa.array(["left out", *texts], pa.string())[1:]
    expected = [b" ".join(text.encode().split()).decode() for text in texts]
    assert Words.of(sliced).joined().to_pylist() == expected


@given(TEXTS)
@settings(deadline=None)
def test_term_hashes_are_equal_iff_terms_are_equal(words):
    expected = [
        term for word in words for term in regex.findall(r"語|[abé]+", word.lower())
    ]
    hashes = Terms(pa.array(words, pa.string())).hashes().tolist()
    assert (
        len(set(zip(expected, hashes, strict=True)))
        == len(set(expected))
        == len(set(hashes))
    )


def test_single_and_batched_ngram_buckets_match():
    hashing = NgramHashing(order=3, bits=20)
    buckets, counted = hashing.buckets(Spelling(pa.array(["aé,", "c"])))
    ngrams = ["\0\0a", "\0aé", "aé\0", "\0\0c", "\0c\0"]
    for length in (1, 2, 3):
        expected = [hashing.bucket(ngram[-length:]) for ngram in ngrams]
        assert buckets[length - 1][counted].tolist() == expected


def test_batch_slices_preserve_text_boundaries_and_order():
    texts = pa.array(["a" * length for length in (3, 0, 50, 2, 2, 9)])
    assert batch_slices(texts, 10) == [slice(0, 3), slice(3, 5), slice(5, 6)]
    assert batch_slices(texts[:0]) == [slice(0, 0)]


def test_ngram_counts_include_all_words_when_long_text_is_chunked(spark):
    rows = [*make_edge_case_rows(), (1, " ".join(f"w{i}x ab" for i in range(30_000)))]
    hashing = NgramHashing(order=3, bits=12)
    counts = hashing.count(documents(spark, rows).withColumn("label", lit("all")))
    full_texts = pc.utf8_lower(pa.array([text or "" for _, text in rows]))
    buckets, counted = hashing.buckets(Spelling(full_texts))
    assert (
        counts["all"] == np.bincount(buckets[:, counted].ravel(), minlength=2**12)
    ).all()


def test_word_cache_skips_long_words():
    cache_misses = []
    cached_fn = word_cache(8)(cache_misses.append)
    for word in ["short", "long" * 100] * 2:
        cached_fn(word)
    assert cache_misses == ["short", "long" * 100, "long" * 100]


def test_map_texts_sanitizes_nulls_and_invalid_utf8(spark):
    invalid_utf8 = unhex(lit("61FF62")).cast("string")
    texts_df = spark.range(2).select(when(col("id") == 1, invalid_utf8).alias("text"))
    actual = texts_df.select(map_texts("text", lambda batch: batch, "string")).collect()
    assert [text for (text,) in actual] == ["", "a\N{REPLACEMENT CHARACTER}b"]


def test_sample_per_label_caps_common_labels_and_keeps_all_rare_rows(spark):
    df = spark.range(3000).selectExpr(
        "id AS doc_id", "if(id < 7, 'rare', 'common') AS label"
    )
    sample = sample_per_label(df, {"rare": 7, "common": 2993}, bound=50).collect()
    assert Counter(row.label for row in sample) == {"rare": 7, "common": 50}


def test_logistic_regression_recovers_true_coefficients():
    rng = np.random.default_rng(0)
    features = rng.normal(5, 2, (20_000, 2))
    labels = rng.random(20_000) < sigmoid(features @ [1.0, -0.5] - 2)
    coefficients, intercept = fit_logistic(features, labels, np.ones(20_000))
    assert np.allclose([*coefficients, intercept], [1.0, -0.5, -2], atol=0.1)
