"""Helpers for running NumPy code over full texts in batches of a few megabytes.

Words repeat heavily, so operators tokenize each batch once, compute over its distinct words, and
map the results back to the texts by index.
"""

from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from functools import lru_cache, wraps
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, coalesce, lit, make_valid_utf8

from flightmart.llm.arrays import lengths_to_bounds, reduce_rows, to_lists
from flightmart.sources.shipping import ship_package

# A task's working memory is a small multiple of this or of its longest text, whichever is larger.
BATCH_BYTES = 2 * 2**20
MAX_CACHED_WORD_LENGTH = 64


@dataclass(frozen=True)
class Words:
    """Dictionary-encoded words: text ``i`` is ``distinct[codes[bounds[i]:bounds[i + 1]]]``."""

    distinct: pa.Array
    codes: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> "Words":
        """Split ``texts`` on ASCII whitespace."""
        word_lists = pc.ascii_split_whitespace(texts)
        words = word_lists.flatten()
        bounds = lengths_to_bounds(word_lists.value_lengths().to_numpy())
        encoded = words.dictionary_encode()
        distinct = encoded.dictionary
        codes = encoded.indices.to_numpy()
        empty_code = distinct.index("").as_py()
        if empty_code >= 0:
            is_word = codes != empty_code
            bounds = bounds - np.searchsorted(np.flatnonzero(~is_word), bounds)
            codes = codes[is_word]
            codes -= codes > empty_code
            distinct = pa.concat_arrays(
                [distinct[:empty_code], distinct[empty_code + 1 :]]
            )
        return cls(distinct, codes.astype(np.intp), bounds)

    def counts(self) -> np.ndarray:
        """Count the occurrences of each distinct word."""
        return np.bincount(self.codes, minlength=len(self.distinct))

    def total(self, values: np.ndarray) -> np.ndarray:
        """Sum ``values``, which has one entry per distinct word, over the words of each text."""
        return reduce_rows(values[self.codes], self.bounds)

    def joined(self) -> pa.Array:
        """Rebuild each text by joining its words with single spaces."""
        words = self.distinct.cast(pa.string()).take(self.codes)
        return pc.binary_join(to_lists(words, self.bounds), " ")


def word_cache(maxsize: int) -> Callable[[Callable], Callable]:
    """Memoize a per-word function with ``lru_cache``, bypassing the cache for long words.

    Encoded data and scripts written without spaces can produce words as long as an entire text,
    and a worker must not hold thousands of those in memory.
    """

    def decorator(func: Callable) -> Callable:
        cached = lru_cache(maxsize)(func)

        @wraps(func)
        def wrapper(word: str, *args: object) -> object:
            return (cached if len(word) <= MAX_CACHED_WORD_LENGTH else func)(
                word, *args
            )

        return wrapper

    return decorator


def sanitize_text(text: Column | str) -> Column:
    """Replace null ``text`` with an empty string and invalid UTF-8 sequences with U+FFFD."""
    return make_valid_utf8(coalesce(text, lit("")))


def batch_slices(texts: pa.Array, batch_bytes: int = BATCH_BYTES) -> list[slice]:
    """Return one or more slices of about ``batch_bytes`` each, without splitting any text."""
    starts = lengths_to_bounds(pc.binary_length(texts).to_numpy() + 1)[:-1]
    split_points = np.flatnonzero(np.diff(starts // batch_bytes)) + 1
    return [
        slice(*bounds) for bounds in pairwise([0, *split_points.tolist(), len(texts)])
    ]


def map_texts(
    text: Column | str, func: Callable[[pa.Array], pa.Array], return_type: str
) -> Column:
    """Apply ``func`` to batches of full texts as an Arrow UDF with the given ``return_type``."""
    ship_package(SparkSession.active())

    def apply_batched(texts: pa.Array) -> pa.Array:
        batches = _split_batches([pa.record_batch({"text": texts})], BATCH_BYTES)
        return pa.concat_arrays([func(batch["text"]) for batch in batches])

    return arrow_udf(apply_batched, return_type)(sanitize_text(text))


def map_text_rows(
    rows: DataFrame,
    func: Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]],
    schema: str,
    batch_bytes: int = BATCH_BYTES,
) -> DataFrame:
    """Apply ``func`` with ``mapInArrow`` in small batches, keeping each ``text`` value intact."""
    ship_package(rows.sparkSession)

    def apply_batched(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return func(_split_batches(batches, batch_bytes))

    return rows.withColumn("text", sanitize_text("text")).mapInArrow(
        apply_batched, schema
    )


def _split_batches(
    batches: Iterable[pa.RecordBatch], batch_bytes: int
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for batch_slice in batch_slices(batch["text"], batch_bytes):
            yield batch[batch_slice]
            # Arrow's memory pool retains freed memory; release it so NumPy and the JVM can use it.
            pa.default_memory_pool().release_unused()
