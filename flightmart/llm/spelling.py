"""Character-level word features: character classes, hashed n-grams and term extraction."""

import sys
from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flightmart.llm.arrays import (
    GOLDEN_GAMMA,
    MIX_MULTIPLIER_1,
    lengths_to_bounds,
    mix64,
    ranges,
    to_lists,
)
from flightmart.llm.text import Words, map_text_rows, batch_slices

# N-grams use about 100 times the memory of their input words, so limit the input bytes per batch.
SPELLING_BATCH_BYTES = 2**16
# A task flushes its count tables once it has buffered this many.
TABLES_PER_TASK = 64

# Character classes. Values >= MARK are word characters, and values >= LOWER are letters.
OTHER, DIGIT, MARK, LOWER, UPPER, IDEOGRAPH = range(6)
CLASS_PATTERNS = {
    DIGIT: r"\p{N}+",
    MARK: r"\p{M}+",
    LOWER: r"\p{L}+",
    UPPER: r"[\p{Lu}\p{Lt}]+",
    IDEOGRAPH: r"(?V1)[\p{L}&&[\p{Han}\p{Hiragana}\p{Katakana}]]+",
}


@cache
def character_classes() -> np.ndarray:
    """Build a lookup table from Unicode code point to character class."""
    code_points = np.arange(sys.maxunicode + 1, dtype="<u4")
    characters = code_points.tobytes().decode("utf-32-le", "surrogatepass")
    classes = np.full(len(code_points), OTHER, np.uint8)
    for char_class, pattern in CLASS_PATTERNS.items():
        for match in regex.finditer(pattern, characters):
            classes[match.start() : match.end()] = char_class
    return classes


class Spelling:
    """A batch of words stored as a ragged array of code points, with a space after each word."""

    def __init__(self, words: pa.Array):
        padded = pa.concat_arrays([words.cast(pa.string()), pa.array([""])])
        joined = pc.binary_join(
            to_lists(padded, lengths_to_bounds([len(padded)])), " "
        )[0].as_py()
        self.points = np.frombuffer(joined.encode("utf-32-le"), "<u4")
        self.classes = character_classes().take(self.points)
        self.bounds = lengths_to_bounds(pc.utf8_length(words).to_numpy() + 1)


class Terms:
    """Lowercased letter sequences extracted from words; each ideograph is a separate term.

    The terms of word ``i`` span the indices ``bounds[i]:bounds[i + 1]``.
    """

    def __init__(self, words: pa.Array, with_digits: bool = False):
        spelling = Spelling(pc.utf8_lower(words))
        in_term = spelling.classes >= (DIGIT if with_digits else MARK)
        joinable = in_term & (spelling.classes != IDEOGRAPH)
        starts = np.flatnonzero(in_term & ~(joinable & np.roll(joinable, 1)))
        self.lengths = (
            np.flatnonzero(in_term & ~(joinable & np.roll(joinable, -1))) + 1 - starts
        )
        self.bounds = np.searchsorted(starts, spelling.bounds)
        positions = ranges(np.ones_like(starts), self.lengths).view(np.uint64)
        self._starts = lengths_to_bounds(self.lengths)[:-1]
        self._sums = np.cumulative_sum(
            mix64((positions << 32) | spelling.points[in_term]), include_initial=True
        )

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each term."""
        return mix64(self._sums[self._starts + self.lengths] - self._sums[self._starts])

    def stem_hashes(self, length: int) -> np.ndarray:
        """Hash each term's first ``length`` characters to 64 bits, distinct from ``hashes()``."""
        ends = self._starts + np.minimum(self.lengths, length)
        return self._sums[ends] - self._sums[self._starts]


@dataclass(frozen=True)
class NgramHashing:
    """Hashes lowercased character n-grams of length 1 to ``order`` into ``2 ** bits`` buckets.

    Non-word characters are treated as padding, with code 0. An n-gram ends on a word character or
    on the padding right after a word, and is left-padded instead of crossing into the previous word.
    """

    order: int
    bits: int

    def buckets(self, lowercased: Spelling) -> tuple[np.ndarray, np.ndarray]:
        """Return the buckets by n-gram length and end position, and a mask of valid positions."""
        in_word = lowercased.classes >= MARK
        codes = (lowercased.points * in_word).astype(np.uint64)
        multipliers = in_word[:-1] * np.uint64(MIX_MULTIPLIER_1)
        buckets = np.empty((self.order, len(codes)), np.uint64)
        hashes = codes.copy()
        for length, bucket in enumerate(buckets, 1):
            if length > 1:
                np.add(hashes[:-1] * multipliers, codes[1:], out=hashes[1:])
            np.add(hashes, length << 32, out=bucket)
            bucket *= GOLDEN_GAMMA
            bucket >>= 64 - self.bits
        return buckets.view(np.int64), in_word | np.roll(in_word, 1)

    def bucket(self, ngram: str) -> int:
        """Return the bucket of a single n-gram, with padding given as the null character."""
        hash_value = 0
        for character in ngram:
            hash_value = hash_value * MIX_MULTIPLIER_1 + ord(character)
        return (hash_value + (len(ngram) << 32)) * GOLDEN_GAMMA % 2**64 >> (
            64 - self.bits
        )

    def count_rows(self, rows: DataFrame) -> DataFrame:
        """Return the n-gram count ``n`` per ``label`` and ``bucket`` over the full ``text`` values.

        Tasks pre-aggregate their counts, so shuffle and result sizes do not scale with text size.
        """
        schema = "label string, bucket int, n double"
        partial_counts = map_text_rows(
            rows.select("label", "text"), self._count_partition, schema
        )
        return partial_counts.groupBy("label", "bucket").agg(F.sum("n").alias("n"))

    def count(self, rows: DataFrame) -> dict[str, np.ndarray]:
        """Collect ``count_rows`` to the driver as one array per label; assumes few labels."""
        totals = self.count_rows(rows).toArrow()
        counts = {}
        for label in pc.unique(totals["label"]).to_pylist():
            label_totals = totals.filter(pc.field("label") == label)
            counts[label] = np.bincount(
                label_totals["bucket"], label_totals["n"], 2**self.bits
            )
        return counts

    def _count_partition(
        self, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        counts = defaultdict(lambda: np.zeros(2**self.bits))
        for batch in batches:
            for label in pc.unique(batch["label"]).to_pylist():
                words = Words.of(batch["text"].filter(pc.equal(batch["label"], label)))
                self._add_words(words, counts[label])
                if len(counts) == TABLES_PER_TASK:
                    yield from _flush_counts(counts)
        yield from _flush_counts(counts)

    def _add_words(self, words: Words, table: np.ndarray) -> None:
        lowercased = pc.utf8_lower(words.distinct)
        word_counts = words.counts().astype(float)
        for batch_slice in batch_slices(lowercased, SPELLING_BATCH_BYTES):
            spelling = Spelling(lowercased[batch_slice])
            buckets, is_ngram_end = self.buckets(spelling)
            weights = (
                np.repeat(word_counts[batch_slice], np.diff(spelling.bounds))
                * is_ngram_end
            )
            for bucket in buckets:
                np.add.at(table, bucket, weights)


def _flush_counts(counts: dict[str, np.ndarray]) -> Iterator[pa.RecordBatch]:
    while counts:
        label, table = counts.popitem()
        nonzero = np.flatnonzero(table).astype(np.int32)
        labels = pa.repeat(label, len(nonzero))
        yield pa.record_batch({"label": labels, "bucket": nonzero, "n": table[nonzero]})
