"""Language identification with error-correcting output codes (Dietterich and Bakiri, 1995).

Each language is assigned a codeword, and each bit splits the languages into a positive and a
negative class. One binary classifier per bit is trained on character n-grams. The predicted
language is the one whose codeword is closest to the classifier outputs, which tolerates a few bit
errors. Distance is measured as a loss that weights each bit by its reliability for that language
(loss-weighted decoding; Escalera, Pujol and Radeva, 2010).
"""

from dataclasses import dataclass
from functools import partial
from math import ceil, log2

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col

from flightmart.llm.arrays import reduce_rows, to_lists, to_struct
from flightmart.llm.fitting import fit_logistic, sample_per_label
from flightmart.llm.spelling import LOWER, NgramHashing, Spelling
from flightmart.llm.text import Words, map_texts
from flightmart.llm.vectors import to_list_array
from flightmart.sources.scratch import materialize

UNDETERMINED = "und"
NGRAMS = NgramHashing(order=4, bits=17)
MAX_EXHAUSTIVE_LANGUAGES = 6
N_CANDIDATE_CODES = 200
# Weight of the cross-language mean when smoothing each language's n-gram distribution.
SMOOTHING = 0.01
# N-gram count at which a text gets half the confidence of a very long text.
HALF_CONFIDENCE_NGRAMS = 20

PREDICTION_DDL = (
    "struct<lang string, score double, runner_up string, ambiguous boolean>"
)


@dataclass(frozen=True)
class Decoder:
    """Decodes per-bit mean log-likelihood ratios into a language prediction.

    Both matrices have one row per language: ``codewords`` entries are -1 or 1, and each
    ``reliability`` row sums to 1.
    """

    languages: list[str]
    codewords: np.ndarray
    slopes: np.ndarray
    intercepts: np.ndarray
    reliability: np.ndarray

    def chances(self, margins: np.ndarray) -> np.ndarray:
        """Return language probabilities per text from each codeword's weighted logistic loss."""
        positive_loss = np.logaddexp(0, -margins)
        negative_loss = np.logaddexp(0, margins)
        losses = positive_loss @ (self.reliability * (self.codewords > 0)).T
        losses += negative_loss @ (self.reliability * (self.codewords < 0)).T
        # Codewords differ in about half their bits, so double the loss to get one bit's log-odds.
        odds = np.exp(2 * (losses.min(axis=1, keepdims=True) - losses))
        return odds / odds.sum(axis=1, keepdims=True)


@dataclass(frozen=True)
class LanguageIdentifier:
    """Fitted model holding the broadcast per-bit n-gram ``weights`` and their ``decoder``."""

    weights: Broadcast
    decoder: Decoder

    def predict(self, text: Column | str, min_score_gap: float = 0.5) -> Column:
        """Predict the language of the full ``text``.

        Returns a struct of ``lang``, ``score``, ``runner_up`` and ``ambiguous``. ``score`` is the
        predicted language's probability, and the prediction is ambiguous if it exceeds the
        runner-up's by less than ``min_score_gap``. Ties are broken by language sort order. The
        result is ``und`` with score 0 if the text is null or has no letters, or if the model has
        no languages.
        """
        return map_texts(
            text, partial(self._predict_batch, min_score_gap), PREDICTION_DDL
        )

    def _predict_batch(self, min_score_gap: float, texts: pa.Array) -> pa.Array:
        decoder = self.decoder
        ratios, confidence = _compute_bit_ratios(self.weights.value, texts)
        is_unknown = (confidence == 0) | (not decoder.languages)
        probs = np.zeros((len(texts), len(decoder.languages) + 2))
        if decoder.languages:
            margins = (ratios * decoder.slopes + decoder.intercepts) * confidence[
                :, None
            ]
            probs[:, :-2] = decoder.chances(margins) * ~is_unknown[:, None]
        top_two = np.argsort(-probs, kind="stable")[:, :2]
        best_prob, runner_up_prob = np.take_along_axis(probs, top_two, 1).T
        labels = pa.array([*decoder.languages, None, None], pa.string())
        return to_struct(
            lang=labels.take(pa.array(top_two[:, 0], mask=is_unknown)).fill_null(
                UNDETERMINED
            ),
            score=best_prob,
            runner_up=labels.take(pa.array(top_two[:, 1], mask=is_unknown)),
            ambiguous=best_prob - runner_up_prob < min_score_gap,
        )


def fit_language_identifier(
    train_df: DataFrame, calibration_rows: int = 1000
) -> LanguageIdentifier:
    """Fit a language identifier on the full ``text`` of every row with a non-null ``lang``.

    The classifiers are naive Bayes models trained on the n-gram counts of those rows, including
    duplicates. Their slope, intercept and reliability are calibrated on up to ``calibration_rows``
    rows per language, sampled by ``doc_id``. Other columns are ignored. With one classifier per
    bit, model size is logarithmic in the number of languages.
    """
    labelled_df = train_df.select(
        "doc_id", "text", col("lang").cast("string").alias("label")
    )
    labelled_df = labelled_df.filter(col("label").isNotNull())
    label_counts = dict(labelled_df.groupBy("label").count().collect())
    languages = sorted(label_counts)
    codewords = make_codewords(len(languages))
    weights = _fit_bit_weights(labelled_df, languages, codewords)
    weights = train_df.sparkSession.sparkContext.broadcast(weights)

    sample_keys_df = sample_per_label(labelled_df, label_counts, calibration_rows)
    sample = labelled_df.join(
        broadcast(sample_keys_df), ["doc_id", "label"], "left_semi"
    )
    ratios = map_texts("text", partial(_compute_ratio_lists, weights), "array<double>")
    sample = sample.select("doc_id", "label", ratios.alias("ratios"))
    sample = (
        sample.groupBy("label", "doc_id").agg(F.max("ratios").alias("ratios")).collect()
    )
    sample = sorted(row for row in sample if row.ratios)
    decoder = _fit_decoder(
        languages,
        codewords,
        np.array([row.ratios for row in sample]).reshape(
            len(sample), codewords.shape[1]
        ),
        np.array([languages.index(row.label) for row in sample], np.intp),
    )
    return LanguageIdentifier(weights, decoder)


def make_codewords(n_languages: int) -> np.ndarray:
    """Build a -1/1 code matrix with one well-separated codeword per language.

    Up to ``MAX_EXHAUSTIVE_LANGUAGES``, the code has one bit for every possible binary split. Above
    that, it has ``ceil(10 * log2(n_languages))`` random balanced splits, taken from the candidate
    code with the largest minimum Hamming distance.
    """
    if n_languages <= MAX_EXHAUSTIVE_LANGUAGES:
        split_masks = np.arange(1, 2 ** max(n_languages - 1, 0))
        return (split_masks >> np.arange(n_languages)[:, None] & 1) * 2 - 1
    rng = np.random.default_rng(0)
    base_code = np.tile(
        np.arange(n_languages)[:, None] % 2 * 2 - 1, ceil(10 * log2(n_languages))
    )
    candidates = [rng.permuted(base_code, axis=0) for _ in range(N_CANDIDATE_CODES)]
    return min(
        candidates,
        key=lambda code: (code @ code.T)[np.triu_indices(n_languages, 1)].max(),
    )


def _fit_bit_weights(
    df: DataFrame, languages: list[str], codewords: np.ndarray
) -> np.ndarray:
    """Compute the log-likelihood ratio per bit and hash bucket, weighting languages equally.

    Frequencies are aggregated by class in Spark, so per-language tables never reach the driver.
    """
    weights = np.zeros((codewords.shape[1], 2**NGRAMS.bits), np.float32)
    if not len(weights):
        return weights
    counts_df = materialize(NGRAMS.count_rows(df))
    codes = pa.table(
        {"label": languages, "side": to_list_array((codewords > 0).astype(np.int8))}
    )
    codes = df.sparkSession.createDataFrame(codes)
    totals_df = (
        counts_df.groupBy("label").agg(F.sum("n").alias("total")).join(codes, "label")
    )
    freq = col("n") / col("total")
    positive_sums = (F.sum(freq * col("side")[bit]) for bit in range(len(weights)))
    sums_df = (
        counts_df.join(totals_df, "label")
        .groupBy("bucket")
        .agg(F.sum(freq), *positive_sums)
    )
    buckets, *sums = sums_df.toArrow().columns
    bucket_freqs = (np.bincount(buckets, column, 2**NGRAMS.bits) for column in sums)
    total_freq = next(bucket_freqs)
    smoothing_term = SMOOTHING * (total_freq / len(languages) + 2**-NGRAMS.bits)
    for row, positive, n in zip(
        weights, bucket_freqs, (codewords > 0).sum(axis=0), strict=True
    ):
        negative = (total_freq - positive) / (len(languages) - n)
        row[:] = np.log((positive / n + smoothing_term) / (negative + smoothing_term))
    return weights


def _compute_bit_ratios(
    weights: np.ndarray, texts: pa.Array
) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's mean n-gram weight per bit and its confidence (0 if it has no letters)."""
    words = Words.of(texts)
    spelling = Spelling(pc.utf8_lower(words.distinct))
    buckets, ngram_mask = NGRAMS.buckets(spelling)

    def sum_by_text(values: np.ndarray) -> np.ndarray:
        return words.total(reduce_rows(values, spelling.bounds).astype(float))

    n_ngrams = (
        NGRAMS.order
        * sum_by_text(ngram_mask)
        * (sum_by_text(spelling.classes >= LOWER) > 0)
    )
    sums = np.zeros((len(texts), len(weights)))
    for bit, row in enumerate(weights):
        sums[:, bit] = sum_by_text(
            sum(row.take(bucket) for bucket in buckets) * ngram_mask
        )
    return sums / np.maximum(n_ngrams, 1)[:, None], n_ngrams / (
        n_ngrams + HALF_CONFIDENCE_NGRAMS
    )


def _compute_ratio_lists(weights: Broadcast, texts: pa.Array) -> pa.Array:
    """Return a list of per-bit ratios for each text, empty if the text has no letters."""
    ratios, confidence = _compute_bit_ratios(weights.value, texts)
    bounds = np.cumulative_sum(confidence > 0, include_initial=True) * ratios.shape[1]
    return to_lists(ratios[confidence > 0].ravel(), bounds)


def _fit_decoder(
    languages: list[str],
    codewords: np.ndarray,
    ratios: np.ndarray,
    label_ids: np.ndarray,
) -> Decoder:
    slopes = np.ones(codewords.shape[1])
    intercepts = np.zeros(codewords.shape[1])
    is_positive = codewords[label_ids] > 0
    for bit, targets in enumerate(is_positive.T):
        if targets.any() and not targets.all():
            sample_weight = np.ones(len(targets))
            (slopes[bit],), intercepts[bit] = fit_logistic(
                ratios[:, [bit]], targets, sample_weight
            )
    hits = np.ones(codewords.shape)
    np.add.at(hits, label_ids, (ratios * slopes + intercepts > 0) == is_positive)
    return Decoder(
        languages, codewords, slopes, intercepts, hits / hits.sum(1, keepdims=True)
    )
