"""Encode text with an existing ``tokenizers`` vocabulary, caching token ids per distinct word."""

from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from flightmart.llm.arrays import lengths_to_bounds, from_binary, to_binary
from flightmart.llm.text import Words

# When a worker's word cache exceeds this size, all entries outside the current batch are evicted.
REMEMBERED_BYTES = 64 * 2**20
WORDS_PER_CALL = 256
# Sample text used to check whether a tokenizer discards every kind of ASCII whitespace.
WHITESPACE_SAMPLE = " in the\tend,  it's\r\n1 2\x0b. .\x0cdone "


class Encoder:
    """Produces the tokenizer's exact ids, without special tokens, in the narrowest unsigned dtype.

    If the tokenizer discards whitespace, a text's ids are the concatenation of its words' ids, so
    each word is encoded once and cached. Otherwise, each text is encoded in full.
    """

    def __init__(self, definition: str):
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self.n_ids = max(self._tokenizer.get_vocab().values()) + 1
        self.id_type = np.dtype("<u2" if self.n_ids <= 2**16 else "<u4")
        per_word_ids = [
            i for word in WHITESPACE_SAMPLE.split() for i in self._ids(word)
        ]
        self._drops_spaces = per_word_ids == self._ids(WHITESPACE_SAMPLE)
        self._known_words = pa.array([], pa.string())
        self._known_ids = pa.array([], pa.binary())

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Encode ``texts`` into a ragged array of token ids, returned as ``(values, bounds)``."""
        if not self._drops_spaces:
            rows = [
                np.array(self._ids(text), self.id_type).tobytes()
                for text in texts.to_pylist()
            ]
            return from_binary(pa.array(rows, pa.binary()), self.id_type)
        words = Words.of(texts.cast(pa.string()))
        ids, word_bounds = from_binary(
            self._recall(words.distinct).take(words.codes), self.id_type
        )
        return ids, word_bounds[words.bounds]

    def _ids(self, text: str) -> list[int]:
        return self._tokenizer.encode(text, add_special_tokens=False).ids

    def _recall(self, words: pa.Array) -> pa.Array:
        """Look up token ids for the distinct ``words``, encoding and caching any cache misses."""
        # Hashing the batch and probing it with the cached words is cheaper than the reverse.
        batch_indices = pc.index_in(self._known_words, words).fill_null(-1).to_numpy()
        cache_hits = np.flatnonzero(batch_indices >= 0)
        cache_indices = np.full(len(words), -1)
        cache_indices[batch_indices[cache_hits]] = cache_hits
        new_words = words.filter(cache_indices < 0)
        cache_indices[cache_indices < 0] = len(self._known_words) + np.arange(
            len(new_words)
        )
        cached_words = pa.concat_arrays([self._known_words, new_words])
        cached_ids = pa.concat_arrays([self._known_ids, *self._encode_words(new_words)])
        ids = cached_ids.take(cache_indices)
        is_full = cached_words.nbytes + cached_ids.nbytes > REMEMBERED_BYTES
        self._known_words, self._known_ids = (
            (words, ids) if is_full else (cached_words, cached_ids)
        )
        return ids

    def _encode_words(self, words: pa.Array) -> list[pa.Array]:
        chunks = []
        for start in range(0, len(words), WORDS_PER_CALL):
            batch = words[start : start + WORDS_PER_CALL].to_pylist()
            encoding = self._tokenizer.encode(
                batch, is_pretokenized=True, add_special_tokens=False
            )
            lengths = np.bincount(
                np.array(encoding.word_ids, np.intp), minlength=len(batch)
            )
            chunks.append(
                to_binary(
                    np.array(encoding.ids, self.id_type), lengths_to_bounds(lengths)
                )
            )
        return chunks


@lru_cache(maxsize=1)
def shared_encoder(definition: str) -> Encoder:
    """Return the per-process encoder for a tokenizer's JSON ``definition``, reused across tasks."""
    return Encoder(definition)
