"""Bloom filter joins that avoid shuffling most wide rows when the keys are too large to broadcast.

The keys are summarized in a blocked Bloom filter (Putze, Sanders and Singler, 2007): each sets a
few bits in one 64-bit word. The filter is a table of bounded size. Rows that it rejects cannot
match and skip the shuffle. Only the remaining candidates are shuffled for the exact join.
"""

from dataclasses import dataclass
from functools import reduce
from math import ceil

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    call_function,
    col,
    lit,
    shiftright,
    shiftrightunsigned,
    xxhash64,
)

from flightmart.operators.joins import (
    estimated_bytes,
    fits_broadcast,
    prefilter_by_keys,
)
from flightmart.sources.scratch import materialize

# These give a false positive rate of about 1 in 200.
KEYS_PER_WORD, BITS_PER_KEY = 4, 4
# Caps the broadcast size. A fuller filter has more false positives: 25% at 20 keys per word.
MAX_WORDS = 2**21
# Minimum ratio of table size to key set size at which a filter is worth building.
MIN_SIZE_RATIO = 3


@dataclass(frozen=True)
class BloomFilter:
    """A materialized sparse table with the ``_bits`` of each non-empty ``_word`` below ``n_words``."""

    words: DataFrame
    n_words: int

    @classmethod
    def of(cls, keys: DataFrame, max_words: int = MAX_WORDS) -> "BloomFilter":
        """Build a filter from the single-column DataFrame ``keys``."""
        n_words = min(max(ceil(keys.count() / KEYS_PER_WORD), 1), max_words)
        word_index, mask = _word_and_mask(col("key"), n_words)
        words = (
            keys.toDF("key")
            .groupBy(word_index.alias("_word"))
            .agg(bit_or(mask).alias("_bits"))
        )
        return cls(materialize(words), n_words)

    def split(self, rows: DataFrame, key: Column) -> tuple[DataFrame, DataFrame]:
        """Split ``rows`` into possible matches and definite non-matches.

        ``key`` must have the same type as the keys used to build the filter.
        """
        word_index, mask = _word_and_mask(key, self.n_words)
        probed = rows.join(
            broadcast(self.words), word_index == self.words["_word"], "left"
        )
        might_match = self.words["_bits"].bitwiseAND(mask).eqNullSafe(mask)
        return probed.filter(might_match).select(rows["*"]), probed.filter(
            ~might_match
        ).select(rows["*"])


def bloom_join(rows: DataFrame, key: Column, table: DataFrame, how: str) -> DataFrame:
    """Left, semi or anti join materialized ``rows`` to a materialized ``table`` on its first column.

    That column must have the same type as ``key`` and is dropped from the result. The table is
    broadcast if it is small enough. The result is the same either way, and null keys never match.
    """
    table = table.toDF("_key", *table.columns[1:])

    def join_to_table(df: DataFrame) -> DataFrame:
        result = df.join(table, key == table["_key"], how)
        return result.drop(table["_key"]) if how == "left" else result

    if fits_broadcast(table):
        return join_to_table(rows)
    candidates, unmatched = BloomFilter.of(table.select("_key")).split(rows, key)
    if how == "left_semi":
        return join_to_table(candidates)
    missing_fields = table.schema[1:] if how == "left" else []
    null_columns = (lit(None).cast(field.dataType) for field in missing_fields)
    return join_to_table(candidates).union(unmatched.select("*", *null_columns))


def bloom_prefilter(table: DataFrame, batch: DataFrame, key: str) -> DataFrame:
    """Extend ``prefilter_by_keys`` to a materialized ``batch`` with too many keys to broadcast."""
    keys = batch.select(col(key).cast(table.schema[key].dataType))
    meets_size_ratio = estimated_bytes(table) >= MIN_SIZE_RATIO * estimated_bytes(keys)
    if fits_broadcast(keys) or not meets_size_ratio:
        return prefilter_by_keys(table, batch, key)
    candidates, _ = BloomFilter.of(keys).split(table, col(key))
    return candidates


def _word_and_mask(key: Column, n_words: int) -> tuple[Column, Column]:
    """Return a key's word index (from the high half of its hash) and bit mask (from the low half)."""
    key_hash = xxhash64(key)
    one = lit(1).cast("long")
    shifts = (
        shiftright(key_hash, 6 * i).bitwiseAND(63).cast("int")
        for i in range(BITS_PER_KEY)
    )
    bits = (call_function("shiftleft", one, shift) for shift in shifts)
    return shiftrightunsigned(key_hash, 32) % n_words, reduce(
        lambda a, b: a.bitwiseOR(b), bits
    )
