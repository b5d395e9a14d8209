"""Toxicity scoring on deobfuscated text.

A lexicon is learned from labelled documents: the words and stems that are significantly more common
in toxic documents, each weighted by its log lift. A text is scored on these weights in its most
toxic passage and over its whole length, so a long text neither dilutes a toxic passage nor
accumulates a high score from scattered matches.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import partial
from math import log

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, greatest, lit, pmod, when, xxhash64

from flightmart.llm.arrays import (
    GOLDEN_GAMMA,
    lengths_to_bounds,
    mix64,
    bounds_to_row_indices,
    reduce_rows,
    ranges,
    to_struct,
)
from flightmart.llm.deobfuscation import Deobfuscator
from flightmart.llm.fitting import fit_logistic, sample_per_label, sigmoid
from flightmart.llm.spelling import Terms
from flightmart.llm.text import Words, map_text_rows, map_texts
from flightmart.session import run_concurrently
from flightmart.sources.scratch import materialize, transient

# Words and stems are hashed to this many bits, which bounds the lexicon size.
FEATURE_BITS = 24
STEM_LENGTHS = (5, 7)
# An example gives a stem one vote per distinct word with that stem, up to this cap. A few examples
# can therefore add a stem to the lexicon, but a single one cannot. See ``compare_vote_limits``.
MAX_VOTES = 3
PASSAGE_WORDS = 150
# A feature enters the lexicon if its log-likelihood ratio against the null hypothesis of equal
# rates reaches MIN_SIGNIFICANCE and it is at least MIN_LIFT times as common in toxic documents.
MIN_SIGNIFICANCE = 9.0
MIN_LIFT = 4.0


@dataclass(frozen=True)
class Lexicon:
    """Sorted hashed ``features`` and their toxicity ``weights``."""

    features: np.ndarray
    weights: np.ndarray

    def measure(self, words: Words) -> np.ndarray:
        """Return log1p of each text's maximum passage score and length-normalized total score."""
        terms = Terms(words.distinct)
        # Single-precision weights sum exactly, so scores do not depend on other texts in the batch.
        features = pa.array(self.features)
        weights = pa.array(self.weights.astype(np.float32))
        matched_weights = [
            weights.take(pc.index_in(hashes, features)).fill_null(0)
            for hashes in _hash_features(terms)
        ]
        term_weights = np.max(matched_weights, axis=0).astype(float)
        word_scores = reduce_rows(term_weights, terms.bounds)[words.codes]
        hits = np.flatnonzero(word_scores)
        hit_bounds = np.searchsorted(hits, words.bounds)
        prefix_sums = np.cumulative_sum(word_scores[hits], include_initial=True)
        passage_starts = np.maximum(
            hits - PASSAGE_WORDS + 1, words.bounds[bounds_to_row_indices(hit_bounds)]
        )
        passage_scores = (
            prefix_sums[1:] - prefix_sums[np.searchsorted(hits, passage_starts)]
        )
        worst = reduce_rows(passage_scores, hit_bounds, np.maximum)
        overall = np.diff(prefix_sums[hit_bounds]) / np.sqrt(
            1 + np.diff(words.bounds) / PASSAGE_WORDS
        )
        return np.log1p(np.column_stack([worst, overall]))


@dataclass(frozen=True)
class ToxicityModel:
    """A logistic regression on lexicon scores, with a broadcast ``Deobfuscator`` and ``Lexicon``."""

    deobfuscator: Broadcast
    lexicon: Broadcast
    slopes: np.ndarray
    intercept: float

    def restore(self, text: Column | str) -> Column:
        """Return the text used for scoring: deobfuscated, lowercase words joined by spaces."""
        return map_texts(text, lambda texts: self._restored(texts).joined(), "string")

    def score(self, text: Column | str) -> Column:
        """Return the probability that ``text`` as a whole is toxic.

        Null or empty text scores the same as text with no lexicon matches. Identical texts get
        identical scores.
        """
        return map_texts(text, self._score_batch, "double")

    def drop_toxic(self, documents: DataFrame, threshold: float = 0.5) -> DataFrame:
        """Keep the rows whose ``text`` scores below ``threshold``, preserving all columns."""
        return documents.filter(self.score("text") < threshold)

    def _restored(self, texts: pa.Array) -> Words:
        return self.deobfuscator.value.restore(texts)

    def _score_batch(self, texts: pa.Array) -> pa.Array:
        lexicon_scores = self.lexicon.value.measure(self._restored(texts))
        return pa.array(
            sigmoid((lexicon_scores * self.slopes).sum(axis=1) + self.intercept)
        )


def fit_toxicity(
    documents: DataFrame,
    labels: DataFrame,
    examples_per_label: int = 10_000,
    max_votes: int = MAX_VOTES,
) -> ToxicityModel:
    """Fit the deobfuscator on all ``text`` in ``documents``, and the classifier on labelled rows.

    ``labels`` maps ``doc_id`` to ``toxic`` (1 for toxic, 0 for clean); other values and null ids
    are skipped. At most ``examples_per_label`` ids per class are sampled by hash, and exact and
    near duplicates among them count once. With no toxic examples, nothing scores as toxic.
    Other columns are ignored.
    """
    deobfuscator = documents.sparkSession.sparkContext.broadcast(
        Deobfuscator.fit(documents)
    )
    examples, class_weights = _prepare_examples(
        documents, labels, deobfuscator, examples_per_label
    )
    return _fit_model(examples, class_weights, deobfuscator, max_votes)


def compare_vote_limits(
    documents: DataFrame,
    labels: DataFrame,
    limits: Sequence[int] = (1, 2, 3, 4, 5),
    n_folds: int = 3,
    examples_per_label: int = 10_000,
) -> dict[int, float]:
    """Return the cross-validated mean squared error for each ``max_votes`` value in ``limits``.

    Only the examples that ``fit_toxicity`` would train on are used, so held-out test labels stay
    unseen. Near duplicates are reduced to one example and cannot leak across folds. With no
    examples, all errors are 0.
    """
    spark = documents.sparkSession
    deobfuscator = spark.sparkContext.broadcast(Deobfuscator.fit(documents))

    def compute_fold_error(limit: int, fold: int) -> float:
        is_held_out = pmod(xxhash64("text"), lit(n_folds)) == fold
        model = _fit_model(
            examples.filter(~is_held_out), class_weights, deobfuscator, limit
        )
        squared_error = (
            lit(class_weights)[col("label")] * (model.score("text") - col("label")) ** 2
        )
        return (
            examples.filter(is_held_out).select(F.sum(squared_error)).first()[0] or 0.0
        )

    with transient():
        examples, class_weights = _prepare_examples(
            documents, labels, deobfuscator, examples_per_label
        )
        total_weight = (
            examples.select(F.sum(lit(class_weights)[col("label")])).first()[0] or 1.0
        )
        fold_jobs = {
            n: [partial(compute_fold_error, n, fold) for fold in range(n_folds)]
            for n in limits
        }
        return {
            limit: sum(run_concurrently(spark, fold_jobs[limit])) / total_weight
            for limit in limits
        }


def _prepare_examples(
    documents: DataFrame,
    labels: DataFrame,
    deobfuscator: Broadcast,
    examples_per_label: int,
) -> tuple[DataFrame, list[float]]:
    """Return the materialized training examples and the class weights (inverse sampling rates)."""
    labelled = labels.select("doc_id", col("toxic").cast("int").alias("label"))
    labelled = labelled.filter(col("label").isin(0, 1) & col("doc_id").isNotNull())
    label_counts = dict(labelled.groupBy("label").count().collect())
    sampled_labels = sample_per_label(labelled, label_counts, examples_per_label)
    class_weights = [
        max(label_counts.get(label, 0) / examples_per_label, 1.0) for label in (0, 1)
    ]
    return (
        _deduplicate_and_deobfuscate(documents, sampled_labels, deobfuscator),
        class_weights,
    )


def _fit_model(
    examples: DataFrame,
    class_weights: Sequence[float],
    deobfuscator: Broadcast,
    max_votes: int,
) -> ToxicityModel:
    sc = examples.sparkSession.sparkContext
    n_examples = {0: 0, 1: 0} | dict(examples.groupBy("label").count().collect())
    lexicon, leave_one_out_lexicons = _fit_lexicons(examples, n_examples, max_votes)
    training_data = map_text_rows(
        examples,
        partial(_measure_examples, sc.broadcast(leave_one_out_lexicons)),
        "label int, worst double, overall double",
    )
    # Add one synthetic clean example with zero scores to handle an empty training set.
    training_data = np.array([(0, 0.0, 0.0), *sorted(training_data.collect())])
    is_toxic = training_data[:, 0] == 1
    weights = np.where(is_toxic, class_weights[1], class_weights[0])
    slopes, intercept = fit_logistic(
        training_data[:, 1:], is_toxic, weights / weights.mean(), 1.0
    )
    return ToxicityModel(deobfuscator, sc.broadcast(lexicon), slopes, intercept)


def _hash_features(terms: Terms) -> np.ndarray:
    """Return the hashed features of each term: one row for full terms, then one per stem length."""
    term_hashes = terms.hashes()
    stem_hashes = [
        np.where(terms.lengths >= n, terms.stem_hashes(n), term_hashes)
        for n in STEM_LENGTHS
    ]
    return (np.array([term_hashes, *stem_hashes]) >> (64 - FEATURE_BITS)).view(np.int64)


def _deduplicate_and_deobfuscate(
    documents: DataFrame, sampled_labels: DataFrame, deobfuscator: Broadcast
) -> DataFrame:
    """Return ``label`` and deobfuscated ``text`` for one sampled document per label and cluster.

    Near duplicates are clustered by the MinHash of their three-word shingles. Without this, every
    word of a single heavily duplicated toxic document would look toxic.
    """

    def deobfuscate_and_fingerprint(texts: pa.Array) -> pa.Array:
        words = deobfuscator.value.restore(texts)
        terms = Terms(words.distinct, with_digits=True)
        hashes = reduce_rows(terms.hashes(), terms.bounds)[words.codes]
        positions = ranges(np.zeros(len(texts), np.int64), np.diff(words.bounds))
        shingles = (
            np.roll(hashes, 2) * GOLDEN_GAMMA + np.roll(hashes, 1)
        ) * GOLDEN_GAMMA + hashes
        shingles = np.where(positions >= 2, mix64(shingles), ~np.uint64(0))
        min_hashes = reduce_rows(shingles, words.bounds, np.minimum)
        fingerprints = np.where(
            np.diff(words.bounds) > 2, min_hashes, reduce_rows(hashes, words.bounds)
        )
        return to_struct(text=words.joined(), family=fingerprints.view(np.int64))

    sample = documents.select("doc_id", "text").join(
        broadcast(sampled_labels), "doc_id"
    )
    restored = map_texts(
        "text", deobfuscate_and_fingerprint, "struct<text string, family long>"
    ).alias("restored")
    sample = sample.select("label", restored).select("label", "restored.*")
    deduplicated = sample.groupBy("label", "family").agg(F.min("text").alias("text"))
    return materialize(deduplicated.drop("family"))


def _fit_lexicons(
    examples: DataFrame, n_examples: dict, max_votes: int
) -> tuple[Lexicon, dict[int, Lexicon]]:
    """Fit the full lexicon and an approximate leave-one-out lexicon for each label."""
    count_cols = "clean_votes", "toxic_votes", "clean_voters", "toxic_voters"
    schema = ", ".join(f"{name} long" for name in ("feature", *count_cols))
    counts = map_text_rows(examples, partial(_count_votes, max_votes), schema)
    counts = counts.groupBy("feature").agg(
        *(F.sum(name).alias(name) for name in count_cols)
    )
    clean = col("clean_votes")
    toxic = col("toxic_votes")
    avg_clean = clean / greatest("clean_voters", lit(1))
    avg_toxic = toxic / greatest("toxic_voters", lit(1))
    weighted = counts.select(
        "feature",
        _feature_weight(clean, toxic, n_examples, max_votes).alias("all"),
        _feature_weight(clean - avg_clean, toxic, n_examples, max_votes).alias("0"),
        _feature_weight(clean, toxic - avg_toxic, n_examples, max_votes).alias("1"),
    )
    table = weighted.filter(greatest("all", "0", "1") > 0).toArrow().sort_by("feature")
    features, *weights = (column.to_numpy() for column in table.columns)
    full_lexicon, *leave_one_out_lexicons = (
        Lexicon(features, column) for column in weights
    )
    return full_lexicon, dict(enumerate(leave_one_out_lexicons))


def _feature_weight(
    clean: Column, toxic: Column, n_examples: dict, max_votes: int
) -> Column:
    """Return a feature's log lift from its clean and toxic votes, or 0 if it is uninformative."""
    n_clean = n_examples[0] + 1
    n_toxic = n_examples[1] + 1
    pooled_rate = (clean + toxic) / (n_clean + n_toxic)
    significance = sum(
        when(observed > 0, observed * F.log(observed / (pooled_rate * n))).otherwise(
            0.0
        )
        for observed, n in ((clean, n_clean), (toxic, n_toxic))
    )
    log_lift = F.log(toxic / (clean + 1) * (n_clean / n_toxic))
    is_informative = (log_lift >= log(MIN_LIFT)) & (significance >= MIN_SIGNIFICANCE)
    return when(toxic <= max_votes, 0.0).when(is_informative, log_lift).otherwise(0.0)


def _count_votes(
    max_votes: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield each feature's clean and toxic vote counts and document frequencies, per batch."""
    for batch in batches:
        words = Words.of(batch["text"])
        terms = Terms(words.distinct)
        n_terms = np.diff(terms.bounds)[words.codes]
        row_indices = bounds_to_row_indices(lengths_to_bounds(n_terms)[words.bounds])
        packed_keys = (
            _hash_features(terms)[:, ranges(terms.bounds[words.codes], n_terms)] << 32
            | row_indices
        )
        term_keys, first_indices = np.unique(packed_keys[0], return_index=True)
        stem_keys = packed_keys[1:, first_indices]
        unique_keys, n_forms = np.unique(
            np.append(term_keys, stem_keys[stem_keys != term_keys]), return_counts=True
        )
        features, doc_counts = np.unique(unique_keys >> 32, return_counts=True)
        votes = np.minimum(n_forms, max_votes)
        bounds = lengths_to_bounds(doc_counts)
        is_toxic = batch["label"].to_numpy()[unique_keys & 2**32 - 1] == 1
        yield pa.record_batch(
            {
                "feature": features,
                "clean_votes": reduce_rows(votes * ~is_toxic, bounds),
                "toxic_votes": reduce_rows(votes * is_toxic, bounds),
                "clean_voters": reduce_rows(~is_toxic, bounds),
                "toxic_voters": reduce_rows(is_toxic, bounds),
            }
        )


def _measure_examples(
    lexicons: Broadcast, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for label, lexicon in lexicons.value.items():
            label_rows = batch.filter(batch["label"].to_numpy() == label)
            worst, overall = lexicon.measure(Words.of(label_rows["text"])).T
            yield pa.record_batch(
                {"label": label_rows["label"], "worst": worst, "overall": overall}
            )
