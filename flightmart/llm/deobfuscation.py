"""Deobfuscate words such as ``1d10t``, ``i d i o t``, ``i.d.i.o.t``, ``id iot`` or ``idiooot``.

Obfuscation is modelled as a noisy channel. Each input character has a few candidate decodings, each
with a cost: itself, a lookalike letter, or a deletion. The candidates form a lattice, and the
Viterbi algorithm finds the path with the lowest combined channel and character language model cost.
"""

from collections.abc import Iterator
from dataclasses import replace
from functools import lru_cache
from itertools import pairwise
from math import log

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from flightmart.llm.arrays import lengths_to_bounds, reduce_rows, ranges
from flightmart.llm.spelling import (
    LOWER,
    MARK,
    NgramHashing,
    Spelling,
    character_classes,
)
from flightmart.llm.text import Words, word_cache

# The letters that digits and symbols stand for in leetspeak.
LOOKALIKES = {
    "0": "o",
    "1": "il",
    "3": "e",
    "4": "a",
    "5": "s",
    "6": "g",
    "7": "t",
    "8": "b",
    "9": "g",
    "!": "i",
    "$": "s",
    "+": "t",
    "@": "a",
    "|": "il",
    "€": "e",
}
# Separators inserted between the letters of a word, and ordinary leading and trailing punctuation.
SEPARATORS = " *,-./_~·\N{SOFT HYPHEN}\N{ZERO WIDTH SPACE}\N{ZERO WIDTH NON-JOINER}\N{ZERO WIDTH JOINER}"
OPENERS = "\"'([{"
CLOSERS = "!\"'),.:;?]}"

# Channel costs, as negative natural log probabilities.
LOOKALIKE_COST = 2.0
SEPARATOR_COST = 1.0
SPLITTING_COST = 4.0
DOUBLING_COST = 4.0
STRETCHING_COST = 0.5
STRAY_SYMBOL_COST = 6.0
RETAINED_SEPARATOR_COST = 2.0

NGRAMS = NgramHashing(order=5, bits=22)
BLANK = "\0"
WORD_START = BLANK * (NGRAMS.order - 1)
# Pseudo-count given to the lower-order estimate when smoothing an n-gram probability.
BACKOFF_WEIGHT = 5.0
UNSEEN_CHARACTER_PROB = 1e-4
# Minimum number of consecutive single characters to treat as a possible spaced-out word.
MIN_SPACED_RUN_LENGTH = 3
# A word may be a fragment if the end-of-word probability after its suffix is below this threshold.
RARE_ENDING_THRESHOLD = 0.02
# Maximum number of entries in each decoder cache.
CACHE_SIZE = 2**15


class Deobfuscator:
    """A character language model and Viterbi decoder built from hashed ``NGRAMS`` counts."""

    def __init__(self, counts: np.ndarray):
        self._counts = counts.astype(np.float32)
        self._n_characters = float(counts.sum(dtype=float)) / NGRAMS.order
        self._count = lru_cache(CACHE_SIZE)(self._count)
        self._probability = lru_cache(CACHE_SIZE)(self._probability)
        self.decode = word_cache(CACHE_SIZE)(self.decode)

    def __reduce__(self):
        return Deobfuscator, (self._counts,)

    @classmethod
    def fit(cls, documents: DataFrame) -> "Deobfuscator":
        """Fit the character n-gram model on the full ``text`` of all ``documents``."""
        counts = NGRAMS.count(documents.select("text", lit("all").alias("label")))
        return cls(counts.get("all", np.zeros(2**NGRAMS.bits)))

    def restore(self, texts: pa.Array) -> Words:
        """Return the lower-cased, deobfuscated words of ``texts``.

        Possible fragments of a word are merged into one entry, which keeps only the spaces that
        are decoded as real word boundaries.
        """
        words = Words.of(texts.cast(pa.string()))
        words = replace(words, distinct=pc.utf8_lower(words.distinct))
        is_fragment = self._ends_rarely(words.distinct)[words.codes]
        words = _merge_with_next(words, is_fragment | _within_spaced_run(words))
        lowercase_words = words.distinct
        needs_decoding = pa.array(self._has_other_readings(lowercase_words))
        decoded = pa.array(
            map(self.decode, lowercase_words.filter(needs_decoding).to_pylist()),
            pa.string(),
        )
        return replace(
            words,
            distinct=pc.replace_with_mask(lowercase_words, needs_decoding, decoded),
        )

    def decode(self, text: str) -> str:
        """Return the most probable decoding of lower-case ``text`` using the Viterbi algorithm."""
        paths = {WORD_START: (0.0, None)}
        for candidates in build_candidate_lattice(text):
            next_paths = {}
            for context, (cost, backpointer) in paths.items():
                for candidate, channel_cost in candidates:
                    next_context, model_cost = self.advance(context, candidate)
                    total_cost = cost + channel_cost + model_cost
                    if (
                        next_context not in next_paths
                        or total_cost < next_paths[next_context][0]
                    ):
                        next_paths[next_context] = total_cost, (candidate, backpointer)
            paths = next_paths
        best_context = min(
            paths, key=lambda context: paths[context][0] + self.advance(context, " ")[1]
        )
        reversed_characters = []
        backpointer = paths[best_context][1]
        while backpointer:
            candidate, backpointer = backpointer
            reversed_characters.append(candidate)
        return "".join(reversed(reversed_characters))

    def advance(self, context: str, candidate: str) -> tuple[str, float]:
        """Return the next context and model cost for a ``candidate`` character, possibly empty."""
        if not candidate:
            return context, 0.0
        if _is_word_character(candidate):
            return context[1:] + candidate, -log(self._probability(context + candidate))
        if context == WORD_START:
            return context, 0.0
        return WORD_START, -log(self._probability(context + BLANK))

    def _count(self, ngram: str) -> float:
        return self._counts.item(NGRAMS.bucket(ngram)) if ngram else self._n_characters

    def _probability(self, ngram: str) -> float:
        """Return P(last character | context), interpolated with lower-order estimates."""
        backoff_prob = (
            self._probability(ngram[1:]) if len(ngram) > 1 else UNSEEN_CHARACTER_PROB
        )
        # Only word ends were counted, but their count equals the number of word starts.
        n_contexts = self._count(BLANK if ngram[-2:-1] == BLANK else ngram[:-1])
        n_ngrams = min(self._count(ngram), n_contexts) if n_contexts else 0.0
        return (n_ngrams + BACKOFF_WEIGHT * backoff_prob) / (
            n_contexts + BACKOFF_WEIGHT
        )

    def _ends_rarely(self, lowercase_words: pa.Array) -> np.ndarray:
        """Flag words with a rare ending, using the longest context with enough observations."""
        suffixes = pc.utf8_slice_codeunits(
            lowercase_words, 1 - NGRAMS.order
        ).dictionary_encode()
        spelling = Spelling(suffixes.dictionary)
        buckets, follows_word = NGRAMS.buckets(spelling)
        ends, is_rare = spelling.bounds[1:] - 1, False
        for contexts, ngrams in pairwise(buckets):
            min_counts = RARE_ENDING_THRESHOLD * self._counts[contexts[ends - 1]]
            is_rare = np.where(
                min_counts > 1, self._counts[ngrams[ends]] < min_counts, is_rare
            )
        return (is_rare & follows_word[ends])[suffixes.indices]

    def _has_other_readings(self, lowercase_words: pa.Array) -> np.ndarray:
        """Flag words containing a letter plus a lookalike, a separator or an unusual repetition.

        A doubled letter is not unusual if its model probability exceeds the channel's doubling
        probability.
        """
        spelling = Spelling(pc.utf8_rtrim(lowercase_words, CLOSERS + SEPARATORS))
        code_points = spelling.points
        is_letter = spelling.classes >= LOWER
        is_unusual = np.zeros(len(code_points), bool)
        symbol_indices = np.flatnonzero(~is_letter)
        is_unusual[symbol_indices] = np.isin(
            code_points[symbol_indices], [*map(ord, [*LOOKALIKES, *SEPARATORS])]
        )
        is_unusual[spelling.bounds[1:] - 1] = False
        is_repeat = is_letter & (code_points == np.roll(code_points, 1))
        is_unusual |= is_repeat & np.roll(is_repeat, 1)
        needs_decoding = (reduce_rows(is_unusual, spelling.bounds) > 0) & (
            reduce_rows(is_letter, spelling.bounds) > 0
        )
        doubled_indices = np.flatnonzero(
            (reduce_rows(is_repeat, spelling.bounds) > 0) & ~needs_decoding
        )
        needs_decoding[doubled_indices] = self._has_unusual_double(
            Spelling(lowercase_words.take(doubled_indices))
        )
        return needs_decoding

    def _has_unusual_double(self, spelling: Spelling) -> np.ndarray:
        (*_, contexts, ngrams), _ = NGRAMS.buckets(spelling)
        probs = self._counts[ngrams] / (
            np.roll(self._counts[contexts], 1) + BACKOFF_WEIGHT
        )
        is_repeat = spelling.points == np.roll(spelling.points, 1)
        near_repeat = is_repeat | np.roll(is_repeat, 1)
        return (
            reduce_rows(near_repeat & (probs < np.exp(-DOUBLING_COST)), spelling.bounds)
            > 0
        )


def build_candidate_lattice(text: str) -> Iterator[list[tuple[str, float]]]:
    """Yield the candidate decodings and their channel costs for each character of ``text``."""
    start = len(text) - len(text.lstrip(OPENERS))
    stop = len(text.rstrip(CLOSERS))
    letter_positions = [
        i for i, c in enumerate(text) if _is_word_character(c) or c in LOOKALIKES
    ] or [0]
    for position, character in enumerate(text):
        is_repeat = position > 0 and text[position - 1] == character
        if (
            _is_word_character(character)
            or character == " "
            or not start <= position < stop
        ):
            candidates = [(character, 0.0)]
        elif is_repeat:
            candidates = [(character, STRETCHING_COST)]
        else:
            is_separator = character in SEPARATORS
            candidates = [
                (
                    character,
                    RETAINED_SEPARATOR_COST if is_separator else STRAY_SYMBOL_COST,
                )
            ]
        candidates += [
            (letter, LOOKALIKE_COST) for letter in LOOKALIKES.get(character, "")
        ]
        if (
            character in SEPARATORS
            and letter_positions[0] < position < letter_positions[-1]
        ):
            is_split = (
                character == " " and position > start + 1 and text[position - 2] != " "
            )
            candidates.append(("", SPLITTING_COST if is_split else SEPARATOR_COST))
        elif is_repeat:
            is_elongated = character * 3 in text[max(position - 2, 0) : position + 2]
            candidates.append(("", STRETCHING_COST if is_elongated else DOUBLING_COST))
        yield candidates


@lru_cache(CACHE_SIZE)
def _is_word_character(character: str) -> bool:
    return bool(character_classes()[ord(character)] >= MARK)


def _within_spaced_run(words: Words) -> np.ndarray:
    """Flag all but the last word of each sufficiently long run of single-character words."""
    stripped = pc.utf8_rtrim(pc.utf8_ltrim(words.distinct, OPENERS), CLOSERS)
    single_char_indices = np.flatnonzero(
        (pc.utf8_length(stripped).to_numpy() <= 1)[words.codes]
    )
    is_start = (np.diff(single_char_indices, prepend=-2) > 1) | np.isin(
        single_char_indices, words.bounds
    )
    starts = single_char_indices[is_start]
    lengths = np.diff(np.flatnonzero(is_start), append=len(single_char_indices))
    is_long_run = lengths >= MIN_SPACED_RUN_LENGTH
    merge_mask = np.zeros(len(words.codes), bool)
    merge_mask[ranges(starts[is_long_run], lengths[is_long_run] - 1)] = True
    return merge_mask


def _merge_with_next(words: Words, merge_mask: np.ndarray) -> Words:
    """Merge each word flagged in ``merge_mask`` with the next in its text, joined by a space."""
    continuations = np.flatnonzero(merge_mask) + 1
    continuations = continuations[~np.isin(continuations, words.bounds)]
    run_offsets = np.flatnonzero(np.diff(continuations, prepend=-1) > 1)
    starts = continuations[run_offsets] - 1
    lengths = np.diff(run_offsets, append=len(continuations)) + 1
    merged = Words(
        words.distinct, words.codes[ranges(starts, lengths)], lengths_to_bounds(lengths)
    ).joined()
    codes = words.codes.copy()
    codes[starts] = len(words.distinct) + np.arange(len(merged))
    return Words(
        pa.concat_arrays([words.distinct, merged]),
        np.delete(codes, continuations),
        words.bounds - np.searchsorted(continuations, words.bounds),
    )
