"""Document likelihood scoring with subword-level and word-level unigram models.

Both models lower-case A-Z, split on ASCII whitespace and append an end-of-text token.

The subword model treats a text as independent draws from an existing vocabulary, terminated by the
end-of-text token. Its probability is summed over all segmentations using the forward algorithm in
log space. The pieces are fixed; their weights are initialised from the vocabulary's scores and
then fitted to the corpus.

The word model is the baseline and uses add-one smoothed counts of all words in the training texts.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from math import log, log10

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    col,
    count,
    floor,
    inline,
    lit,
    log2,
    monotonically_increasing_id,
    octet_length,
    zeroifnull,
)

from flightmart.llm.arrays import bounds_to_row_indices, to_lists, to_struct
from flightmart.llm.lattice import Vocabulary
from flightmart.llm.text import BATCH_BYTES, Words, map_text_rows
from flightmart.operators.joins import join_skewed
from flightmart.sources.scratch import materialize

# Longer words are never broadcast, which caps the broadcast size in bytes as well as rows.
COMMON_WORD_BYTES = 32


@dataclass(frozen=True)
class LikelihoodModel:
    """A fitted vocabulary and the materialised ``word_counts`` of the training texts.

    ``common_words`` holds a copy of the most frequent entries. It is broadcast for map-side
    lookups, so only rare words are shuffled.
    """

    vocabulary: Vocabulary
    word_counts: DataFrame
    common_words: pa.Table
    n_texts: int
    n_tokens: int
    n_distinct_tokens: int

    def score(self, documents_df: DataFrame) -> DataFrame:
        """Score the full ``text`` of every row, including duplicates and rows with null IDs.

        Returns ``doc_id``, ``n_tokens`` (words plus the end-of-text token), ``n_known`` (tokens
        seen in training), and the log10 probabilities ``base_score`` (word model) and ``score``
        (subword model). Null or empty text is scored as a single end-of-text token. Other columns
        are ignored.
        """
        sc = documents_df.sparkSession.sparkContext
        scored_df = map_text_rows(
            documents_df.select(col("doc_id").cast("long"), "text"),
            partial(_score_batches, sc.broadcast((self.vocabulary, self.common_words))),
            "doc_id long, n_words long, n_known long, log_counts double, score double,"
            " rare array<struct<word string, repeats long>>",
            2 * BATCH_BYTES,
        )
        scored_df = materialize(
            scored_df.withColumn("row", monotonically_increasing_id())
        )
        rare_stats_df = (
            join_skewed(
                scored_df.select("row", inline("rare")), self.word_counts, "word"
            )
            .groupBy("row")
            .agg(
                F.sum("repeats").alias("n_rare"),
                F.sum(col("repeats") * F.log10(col("n") + 1)).alias("rare_log_counts"),
            )
        )
        n_tokens = col("n_words") + 1
        log_counts = (
            col("log_counts") + zeroifnull("rare_log_counts") + log10(self.n_texts + 1)
        )
        log_total = log10(self.n_tokens + self.n_distinct_tokens + 1)
        return scored_df.join(rare_stats_df, "row", "left").select(
            "doc_id",
            n_tokens.alias("n_tokens"),
            (col("n_known") + zeroifnull("n_rare") + min(self.n_texts, 1)).alias(
                "n_known"
            ),
            (log_counts - n_tokens * log_total).alias("base_score"),
            "score",
        )


def fit_likelihood(
    train_df: DataFrame,
    vocabulary: Vocabulary,
    rounds: int = 1,
    prior_uses: float = 10_000,
    n_common_words: int = 2**19,
) -> LikelihoodModel:
    """Count the words in the ``text`` column of ``train_df`` and fit the vocabulary weights.

    Runs ``rounds`` iterations of expectation maximisation over the distinct words, using the
    vocabulary's original scores as a prior with a total pseudocount of ``prior_uses``. With zero
    rounds or empty input, the original scores are kept. At most ``n_common_words`` words are
    broadcast; this limit does not affect the scores.
    """
    partial_counts_df = map_text_rows(
        train_df.select("text"), _count_words, "word string, n long", 8 * BATCH_BYTES
    )
    word_counts_df = materialize(
        partial_counts_df.groupBy("word").agg(F.sum("n").alias("n"))
    )
    n_texts = train_df.count()

    fitted_vocab = vocabulary
    for _ in range(rounds):
        piece_counts = _compute_expected_counts(word_counts_df, fitted_vocab)
        piece_counts[-1] = n_texts
        fitted_vocab = vocabulary.reweighted(piece_counts, prior_uses)

    histogram = word_counts_df.groupBy(floor(4 * log2("n"))).agg(
        F.min("n").alias("least"),
        count("*").alias("n_words"),
        F.sum("n").alias("n_tokens"),
    )
    histogram = sorted(histogram.collect(), key=lambda row: -row.least)
    n_top_bins = sum(np.cumsum([row.n_words for row in histogram]) <= n_common_words)
    is_common = (
        col("n") >= histogram[n_top_bins - 1].least if n_top_bins else lit(False)
    )
    common_df = word_counts_df.filter(
        is_common & (octet_length("word") <= COMMON_WORD_BYTES)
    )
    return LikelihoodModel(
        fitted_vocab,
        word_counts_df,
        _with_log_probs(common_df, fitted_vocab).toArrow().combine_chunks(),
        n_texts,
        n_tokens=sum(row.n_tokens for row in histogram) + n_texts,
        n_distinct_tokens=sum(row.n_words for row in histogram) + min(n_texts, 1),
    )


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        words = Words.of(pc.ascii_lower(batch["text"]))
        yield pa.record_batch({"word": words.distinct, "n": words.counts()})


def _compute_expected_counts(
    word_counts_df: DataFrame, vocabulary: Vocabulary
) -> np.ndarray:
    broadcast_vocab = word_counts_df.sparkSession.sparkContext.broadcast(vocabulary)

    def count_pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(len(broadcast_vocab.value.log_probs))
        for batch in batches:
            counts += broadcast_vocab.value.expected_counts(
                batch["word"], batch["n"].to_numpy()
            )
        piece_ids = np.flatnonzero(counts)
        yield pa.record_batch({"piece": piece_ids, "uses": counts[piece_ids]})

    counts = word_counts_df.mapInArrow(count_pieces, "piece long, uses double")
    counts = counts.groupBy("piece").agg(F.sum("uses").alias("uses")).toArrow()
    return np.bincount(
        counts["piece"], counts["uses"], len(vocabulary.log_probs)
    ).astype(float)


def _with_log_probs(word_counts_df: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    broadcast_vocab = word_counts_df.sparkSession.sparkContext.broadcast(vocabulary)

    @arrow_udf("double")
    def log_prob(words: pa.Array) -> pa.Array:
        return pa.array(broadcast_vocab.value.word_log_probs(words))

    return word_counts_df.withColumn("log_prob", log_prob("word"))


def _score_batches(
    model: Broadcast, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Compute each text's subword score, word-model sums for common words and rare word counts."""
    vocabulary, common_words = model.value
    for batch in batches:
        words = Words.of(pc.ascii_lower(batch["text"]))
        common_indices = pc.index_in(words.distinct, common_words["word"])
        counts = common_words["n"].take(common_indices).fill_null(0).to_numpy()
        log_probs = common_words["log_prob"].take(common_indices).to_numpy().copy()
        is_rare = counts == 0
        log_probs[is_rare] = vocabulary.word_log_probs(words.distinct.filter(is_rare))
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"],
                "n_words": np.diff(words.bounds),
                "n_known": words.total(~is_rare),
                "log_counts": words.total(np.log10(counts + 1)),
                "score": (words.total(log_probs) + vocabulary.end_log_prob) / log(10),
                "rare": _count_words_per_text(words, is_rare),
            }
        )


def _count_words_per_text(words: Words, word_mask: np.ndarray) -> pa.Array:
    """Count the occurrences in each text of the words selected by ``word_mask``."""
    indices = np.flatnonzero(word_mask[words.codes])
    packed_keys, counts = np.unique(
        bounds_to_row_indices(words.bounds)[indices] << 32 | words.codes[indices],
        return_counts=True,
    )
    entries = to_struct(word=words.distinct.take(packed_keys % 2**32), repeats=counts)
    return to_lists(
        entries, np.searchsorted(packed_keys >> 32, np.arange(len(words.bounds)))
    )
